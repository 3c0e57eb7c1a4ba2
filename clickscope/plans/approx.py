"""Approximate counts and quantiles from mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), quantiles use
Spark's bounded-memory percentile summary.  Sketches are built per partition
and merged, so their memory stays fixed per group however many rows arrive,
and small groups stay in the sketch's exact list mode.  ``LG_K = 16`` gives a
relative standard error of about 0.4 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.calendar import wall_seconds
from clickscope.operators.facts import PVID, SID, URL, distinct_by_key

# log2 of the HyperLogLog register count.
LG_K = 16


def _approx_distinct(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, LG_K))


def approx_daily_visitors(sessions: DataFrame) -> DataFrame:
    """Per calendar date of session start: approximate distinct visitors and sessions."""
    return sessions.groupBy(F.to_date("created_at").alias("day")).agg(
        _approx_distinct("user_id").alias("visitors"), _approx_distinct(SID).alias("sessions")
    ).orderBy("day")


def approx_distinct_sessions_per_url(pageviews: DataFrame) -> DataFrame:
    """Per url as stored: approximate distinct sessions that viewed it, and its exact distinct views."""
    views = pageviews.select(PVID, URL, SID).distinct()  # repeated deliveries are identical
    return views.groupBy(URL).agg(_approx_distinct(SID).alias("sessions"), F.count(PVID).alias("views"))


def approx_session_duration_quantiles(sessions: DataFrame, pageviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device type: sessions with views, and approximate p50/p90/p99 of seconds from first to last view.

    ``accuracy`` bounds the rank error to ``1/accuracy`` of the group size.
    """
    spans = pageviews.groupBy(SID).agg(
        wall_seconds(F.min("created_at"), F.max("created_at")).cast("double").alias("seconds")
    )
    devices = distinct_by_key(sessions, SID, ["device_type"])
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        spans.join(devices, SID)
        .groupBy("device_type")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
        .select(
            "device_type",
            "sessions",
            F.col("q")[0].alias("p50_seconds"),
            F.col("q")[1].alias("p90_seconds"),
            F.col("q")[2].alias("p99_seconds"),
        )
    )


def approx_top_pages(pageviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed urls with their view counts, ranked 1..k.

    Views are distinct view ids, counted exactly with two partial
    aggregations (copies first, then per url); with the ranking done by a
    top-k that keeps ``k`` rows per partition, no step sorts the whole table.
    """
    views = pageviews.select(PVID, URL).distinct().groupBy(URL).agg(F.count(F.lit(1)).alias("views"))
    top = views.orderBy(F.desc("views"), F.asc(URL)).limit(k)
    return top.select(F.row_number().over(_rank_window()).cast("bigint").alias("rank"), URL, "views")


def _rank_window():
    from pyspark.sql import Window

    # At most k rows reach this window, so one partition is fine.
    return Window.orderBy(F.desc("views"), F.asc(URL))
