"""Live reports maintained while the feed is read as a stream.

Each job reads one table as a file stream (new files are new data), keeps its
aggregation state in the checkpoint folder, and writes updated result rows
every micro-batch to a ``KeyedChangelogSink``.  Run with
``trigger(availableNow=True)`` it processes everything present and stops;
started again on the same checkpoint it resumes where it stopped.

No job drops rows for lateness unless it says so: the deduplicating jobs
remember every key they have seen.  That state grows with the number of
distinct keys, so it is kept on disk by the RocksDB state store, unless the
session names another (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.cleaning import CLEAN_PAGE_SQL, clean_page
from clickscope.operators.facts import OID, PVID, SID, URL
from clickscope.sources.tables import ORDERS, PAGEVIEWS, SCHEMAS, SESSIONS, table_path
from clickscope.streaming.sinks import KeyedChangelogSink, current_rows

# Checkout steps numbered 1-6; both billing pages are step 5.
STEP_URLS: list[tuple[int, str]] = [
    (1, "/products"),
    (2, "/the-original-mr-fuzzy"),
    (3, "/cart"),
    (4, "/shipping"),
    (5, "/billing"),
    (5, "/billing-2"),
    (6, "/thank-you-for-your-order"),
]

#: New files that one micro-batch reads at most; a long backlog is worked off in several.
FILES_PER_BATCH = 1000


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    A table stored as a single file is matched with an exact glob, since the
    file source lists a folder or a pattern.
    """
    path = table_path(root, name)
    if "://" not in path and os.path.isfile(path):
        path = path[:-1] + f"[{path[-1]}]"
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


@dataclass
class StreamRun:
    """Folders of one streaming job: its result changelog and its checkpoint."""

    output: str
    checkpoint: str


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(result: DataFrame, mode: str, run: StreamRun) -> None:
    conf = result.sparkSession.conf
    chosen = conf.get(STATE_STORE_CONF, None)
    writer = (
        result.writeStream.outputMode(mode)
        .foreachBatch(KeyedChangelogSink(run.output))
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
    )
    if chosen:
        writer.start().awaitTermination()
        return
    conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        writer.start().awaitTermination()
    finally:
        conf.unset(STATE_STORE_CONF)


def hour_of(ts: str) -> Column:
    """Timestamp truncated to the hour, computed on zone-less fields."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def channel() -> Column:
    """``paid_<source>`` for tracked visits, else ``organic`` with a referrer or ``direct`` without."""
    src, ref = F.col("utm_source"), F.col("http_referer")
    return (
        F.when(src.isNotNull(), F.concat(F.lit("paid_"), src))
        .when(ref.isNotNull(), F.lit("organic"))
        .otherwise(F.lit("direct"))
    )


DAILY_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue_usd", T.DecimalType(38, 2)),
        T.StructField("cogs_usd", T.DecimalType(38, 2)),
    ]
)


def daily_revenue_stream(orders: DataFrame) -> DataFrame:
    """Daily distinct orders, revenue and cost from an order stream; repeated deliveries count once."""
    return (
        orders.dropDuplicates([OID])
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("price_usd").cast("decimal(38,2)").alias("revenue_usd"),
            F.sum("cogs_usd").cast("decimal(38,2)").alias("cogs_usd"),
        )
    )


def streaming_daily_revenue(spark: SparkSession, root: str, run: StreamRun, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Run the daily revenue stream to the end of the available input; return the current table."""
    _run(daily_revenue_stream(stream_table(spark, root, ORDERS, max_files_per_trigger)), "update", run)
    return current_rows(spark, run.output, DAILY_REVENUE_SCHEMA, ["day"])


STREAMING_DAILY_REVENUE_SQL = """
SELECT CAST(created_at AS DATE) AS day, COUNT(*) AS orders, CAST(SUM(price_usd) AS DECIMAL(38,2)) AS revenue_usd,
       CAST(SUM(cogs_usd) AS DECIMAL(38,2)) AS cogs_usd
FROM (SELECT DISTINCT order_id, created_at, price_usd, cogs_usd FROM web_orders) GROUP BY 1
"""

HOURLY_CHANNEL_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sessions", T.LongType()),
    ]
)


def hourly_channel_sessions_stream(sessions: DataFrame) -> DataFrame:
    """Distinct sessions per hour and channel from a session stream."""
    return (
        sessions.dropDuplicates([SID])
        .groupBy(hour_of("created_at").alias("hour_start"), channel().alias("channel"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def streaming_hourly_channel_sessions(
    spark: SparkSession, root: str, run: StreamRun, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    _run(hourly_channel_sessions_stream(stream_table(spark, root, SESSIONS, max_files_per_trigger)), "update", run)
    return current_rows(spark, run.output, HOURLY_CHANNEL_SCHEMA, ["hour_start", "channel"])


STREAMING_HOURLY_CHANNEL_SESSIONS_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start,
       CASE WHEN utm_source IS NOT NULL THEN 'paid_' || utm_source
            WHEN http_referer IS NOT NULL THEN 'organic' ELSE 'direct' END AS channel,
       COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions GROUP BY 1, 2
"""

SESSION_ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("website_session_id", T.LongType()),
        T.StructField("pageview_count", T.LongType()),
        T.StructField("first_view_at", T.TimestampNTZType()),
        T.StructField("last_view_at", T.TimestampNTZType()),
        T.StructField("landing_page", T.StringType()),
    ]
)


def session_activity_stream(pageviews: DataFrame) -> DataFrame:
    """Per session: distinct views, first and last view time, and the url of the lowest view id."""
    return (
        pageviews.dropDuplicates([PVID])
        .groupBy(SID)
        .agg(
            F.count(F.lit(1)).alias("pageview_count"),
            F.min("created_at").alias("first_view_at"),
            F.max("created_at").alias("last_view_at"),
            F.min_by(URL, PVID).alias("landing_page"),
        )
    )


def streaming_session_activity(
    spark: SparkSession, root: str, run: StreamRun, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    _run(session_activity_stream(stream_table(spark, root, PAGEVIEWS, max_files_per_trigger)), "update", run)
    return current_rows(spark, run.output, SESSION_ACTIVITY_SCHEMA, [SID])


STREAMING_SESSION_ACTIVITY_SQL = """
WITH p AS (SELECT DISTINCT * FROM website_pageviews),
a AS (SELECT website_session_id, COUNT(*) AS pageview_count, MIN(created_at) AS first_view_at,
             MAX(created_at) AS last_view_at, MIN(website_pageview_id) AS first_pv FROM p GROUP BY 1)
SELECT a.website_session_id, a.pageview_count, a.first_view_at, a.last_view_at, p.pageview_url AS landing_page
FROM a JOIN p ON p.website_pageview_id = a.first_pv
"""

FUNNEL_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("website_session_id", T.LongType()),
        T.StructField("max_step", T.LongType()),
        T.StructField("reached_at", T.TimestampNTZType()),
    ]
)


def step_number(url: Column) -> Column:
    expr = F.lit(0)
    for number, page in reversed(STEP_URLS):
        expr = F.when(url == page, F.lit(number)).otherwise(expr)
    return expr.cast("bigint")


def funnel_progress_stream(pageviews: DataFrame) -> DataFrame:
    """Deepest checkout step per session and when it was first reached.

    ``min(struct(-step, time))`` picks the highest step and, within it, the
    earliest view; both are idempotent, so repeated rows need no dedup state.
    """
    agg = pageviews.groupBy(SID).agg(F.min(F.struct((-step_number(F.col(URL))).alias("s"), F.col("created_at").alias("t"))).alias("m"))
    step = (-F.col("m.s")).cast("bigint")
    return agg.select(SID, step.alias("max_step"), F.when(step > 0, F.col("m.t")).alias("reached_at"))


def streaming_funnel_progress(
    spark: SparkSession, root: str, run: StreamRun, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    _run(funnel_progress_stream(stream_table(spark, root, PAGEVIEWS, max_files_per_trigger)), "update", run)
    return current_rows(spark, run.output, FUNNEL_PROGRESS_SCHEMA, [SID])


STREAMING_FUNNEL_PROGRESS_SQL = """
WITH s AS (
  SELECT website_session_id, created_at,
         CASE pageview_url WHEN '/products' THEN 1 WHEN '/the-original-mr-fuzzy' THEN 2 WHEN '/cart' THEN 3
           WHEN '/shipping' THEN 4 WHEN '/billing' THEN 5 WHEN '/billing-2' THEN 5
           WHEN '/thank-you-for-your-order' THEN 6 ELSE 0 END AS step
  FROM website_pageviews),
m AS (SELECT website_session_id, MAX(step) AS max_step FROM s GROUP BY 1)
SELECT m.website_session_id, CAST(m.max_step AS BIGINT) AS max_step,
       CASE WHEN m.max_step > 0 THEN MIN(s.created_at) END AS reached_at
FROM m JOIN s ON s.website_session_id = m.website_session_id AND s.step = m.max_step
GROUP BY m.website_session_id, m.max_step
"""

HOURLY_VIEWS_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("pageview_url", T.StringType()),
        T.StructField("views", T.LongType()),
    ]
)


def watermarked_hourly_views_stream(pageviews: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Views per hour and url; a view arriving after the watermark (max seen time - ``lateness``) passed its hour is dropped.

    Repeated deliveries of a view count once.  Views and windows older than
    the watermark leave the state, so the state stays bounded by the views of
    ``lateness``, whatever the stream's length.
    """
    # Event time must be a zoned timestamp.  The zone-less time is read as UTC, and the hour is
    # turned back by adding its seconds to the epoch, so the session zone has no part in it.
    at = F.col("created_at")
    seconds = F.extract(F.lit("SECOND"), at)
    event_at = F.make_timestamp(F.year(at), F.month(at), F.dayofmonth(at), F.hour(at), F.minute(at), seconds, F.lit("UTC"))
    epoch = F.make_timestamp_ntz(*map(F.lit, (1970, 1, 1, 0, 0, 0)))
    return (
        pageviews.withColumn("event_at", event_at)
        .withWatermark("event_at", lateness)
        .dropDuplicates([PVID, "event_at"])
        .groupBy(F.window("event_at", "1 hour").alias("w"), F.col(URL))
        .agg(F.count(F.lit(1)).alias("views"))
        .select((epoch + F.make_dt_interval(secs=F.unix_seconds("w.start"))).alias("hour_start"), URL, "views")
    )


def streaming_watermarked_hourly_views(
    spark: SparkSession, root: str, run: StreamRun, lateness: str = "2 hours", max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    stream = stream_table(spark, root, PAGEVIEWS, max_files_per_trigger)
    _run(watermarked_hourly_views_stream(stream, lateness), "update", run)
    return current_rows(spark, run.output, HOURLY_VIEWS_SCHEMA, ["hour_start", URL])

SESSION_OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("website_session_id", T.LongType()),
        T.StructField("landing_date", T.DateType()),
        T.StructField("landing_page", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue_usd", T.DecimalType(38, 2)),
    ]
)


def session_outcome_stream(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per session: where and when it landed, its orders and their revenue, from a view stream and an order stream.

    Both streams feed one aggregation by session, so neither waits for the other: an order may come
    before its session's views, and a view with a lower id that comes late moves the landing page.
    A repeated view changes nothing; repeated orders are left out by their remembered ids.
    """
    view = F.struct(PVID, F.to_date("created_at").alias("day"), clean_page().alias("page"))
    views = pageviews.select(SID, view.alias("view"), F.lit(None).cast("decimal(10,2)").alias("price_usd"))
    placed = orders.dropDuplicates([OID]).select(SID, F.lit(None).cast(views.schema["view"].dataType).alias("view"), "price_usd")
    return (
        views.unionByName(placed)
        .groupBy(SID)
        .agg(F.min("view").alias("landing"), F.count("price_usd").alias("orders"), F.coalesce(F.sum("price_usd"), F.lit(0)).cast("decimal(38,2)").alias("revenue_usd"))
        .select(SID, F.col("landing.day").alias("landing_date"), F.col("landing.page").alias("landing_page"), "orders", "revenue_usd")
    )


def landing_conversion(outcomes: DataFrame) -> DataFrame:
    """Sessions, orders and revenue per landing day and page; sessions without views are left out."""
    return outcomes.where("landing_date is not null").groupBy("landing_date", "landing_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue_usd").cast("decimal(38,2)").alias("revenue_usd")
    )


def streaming_landing_conversion(spark: SparkSession, root: str, run: StreamRun, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Read what is new of both streams, update the sessions that it concerns, and report on all of them."""
    streams = (stream_table(spark, root, name, max_files_per_trigger) for name in (PAGEVIEWS, ORDERS))
    _run(session_outcome_stream(*streams), "update", run)
    return landing_conversion(current_rows(spark, run.output, SESSION_OUTCOME_SCHEMA, [SID]))


STREAMING_LANDING_CONVERSION_SQL = f"""
WITH v AS (SELECT website_session_id, arg_min(created_at, website_pageview_id)::DATE AS landing_date, arg_min({CLEAN_PAGE_SQL}, website_pageview_id) AS landing_page
           FROM website_pageviews GROUP BY 1),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM web_orders)
SELECT landing_date, landing_page, COUNT(DISTINCT website_session_id) AS sessions, COUNT(order_id) AS orders,
       CAST(COALESCE(SUM(price_usd), 0) AS DECIMAL(38,2)) AS revenue_usd
FROM v LEFT JOIN o USING (website_session_id) GROUP BY 1, 2
"""
