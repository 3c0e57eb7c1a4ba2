"""Ordered steps within a group (views of a session, sessions of a visitor), split for skew.

A window partitioned by the group alone sends each group to one task, and a
crawler session or a prolific visitor can own a large share of all rows.
These operators therefore window by ``(group, bucket)``, where the bucket is a
coarse slice of the ordering key, and stitch the slices together from a
per-bucket summary that has only one row per bucket.  A hot group spreads over
as many tasks as it has buckets, and the result is exactly that of the plain
window: the bucket width only changes how the work is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.calendar import wall_micros


def next_in_group(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    value: str,
    bucket: Column,
    end_value: str | bytes | None = None,
) -> DataFrame:
    """Pairs ``(group, from_value, to_value)`` of each row and the next row of its group.

    Rows are ordered by ``order``, which must be unique within a group but for
    repeated rows, which count once.  ``bucket`` must be non-decreasing along
    that order.  With ``end_value``, the last row of each group also yields a
    pair ``(value, end_value)``.

    All rows are shuffled once, by group and bucket: repeated rows, next rows
    and the buckets' ends are found there.
    """
    rows = df.select(group, *order, value, bucket.alias("_b")).repartition(group, "_b").distinct()
    within = Window.partitionBy(group, "_b").orderBy(*order)
    steps = rows.select(
        group,
        "_b",
        F.col(value).alias("from_value"),
        F.lead(value).over(within).alias("to_value"),
        F.first(value).over(within).alias("_first"),
        F.lead(F.lit(True)).over(within).alias("_more"),
    )
    inner = steps.where(F.col("to_value").isNotNull()).select(group, "from_value", "to_value")
    across = Window.partitionBy(group).orderBy("_b")
    nxt = F.lead("_first").over(across)
    if end_value is not None:
        nxt = F.coalesce(nxt, F.lit(end_value))
    boundary = steps.where(F.col("_more").isNull()).select(group, "from_value", nxt.alias("to_value"))
    return inner.unionByName(boundary.where(F.col("to_value").isNotNull()))


def gap_runs(
    df: DataFrame,
    group: str,
    time_col: str,
    tie: str,
    gap_seconds: int,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Per group: rows, runs separated by gaps of more than ``gap_seconds``, and the longest run.

    Rows are ordered by ``(time_col, tie)``; a new run starts at the first row
    and after every gap strictly longer than ``gap_seconds``.  Work is split by
    ``bucket_seconds`` slices of time.  Each slice reports its first and last
    time, its run count, the lengths of its first, last and longest run; runs
    that cross slice edges are then chained from that summary alone.
    Returns ``group, rows, runs, longest_run``.
    """
    t = wall_micros(time_col)
    rows = df.select(group, tie, t.alias("_t")).withColumn("_b", F.floor(F.col("_t") / (bucket_seconds * 1_000_000)))
    gap = gap_seconds * 1_000_000
    w = Window.partitionBy(group, "_b").orderBy("_t", tie)
    prev = F.lag("_t").over(w)
    flagged = rows.withColumn("_brk", F.when(prev.isNull() | (F.col("_t") - prev > gap), 1).otherwise(0))
    flagged = flagged.withColumn("_run", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = flagged.groupBy(group, "_b", "_run").agg(
        F.count(F.lit(1)).alias("_len"), F.min("_t").alias("_start"), F.max("_t").alias("_end")
    )
    per_bucket = runs.groupBy(group, "_b").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("_len").alias("n_rows"),
        F.min("_start").alias("first_t"),
        F.max("_end").alias("last_t"),
        F.min_by("_len", "_run").alias("first_len"),
        F.max_by("_len", "_run").alias("last_len"),
        F.max("_len").alias("max_len"),
    )
    across = Window.partitionBy(group).orderBy("_b")
    joined = (F.col("first_t") - F.lag("last_t").over(across)) <= gap
    s = per_bucket.withColumn("joined", F.coalesce(joined, F.lit(False)))
    upto = across.rowsBetween(Window.unboundedPreceding, 0)
    before_me = across.rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn(
        "head_chain",
        F.sum(F.when(F.col("joined"), 0).otherwise(1)).over(upto)
        + F.coalesce(F.sum(F.when(F.col("n_runs") >= 2, 1).otherwise(0)).over(before_me), F.lit(0)),
    )
    heads = s.select(group, F.col("head_chain").alias("chain"), F.when(F.col("n_runs") == 1, F.col("n_rows")).otherwise(F.col("first_len")).alias("piece"))
    tails = s.where(F.col("n_runs") >= 2).select(group, (F.col("head_chain") + 1).alias("chain"), F.col("last_len").alias("piece"))
    chains = heads.unionByName(tails).groupBy(group, "chain").agg(F.sum("piece").alias("chain_len"))
    longest_chain = chains.groupBy(group).agg(F.max("chain_len").alias("longest_chain"))
    totals = s.groupBy(group).agg(
        F.sum("n_rows").cast("bigint").alias("rows"),
        (F.sum("n_runs") - F.count_if(F.col("joined"))).cast("bigint").alias("runs"),
        F.max("max_len").alias("longest_inner"),
    )
    return totals.join(longest_chain, group).select(
        group, "rows", "runs", F.greatest("longest_inner", "longest_chain").cast("bigint").alias("longest_run")
    )
