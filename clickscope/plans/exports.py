"""Tables written for later reports and for other tools.

* ``daily_metrics_export`` writes one folder per calendar date.  Each write
  uses dynamic partition overwrite, so a date's folder is replaced as a whole
  when the write job commits and never shows half-written files.  Dates are
  written in chunks, each its own job; a rerun compares the metrics with those
  on disk and writes only dates that are missing or have changed, so reruns
  leave equal contents.
* The per-session fact tables, the board report and the orphan-order list are
  plain overwrites of their own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.operators.facts import SID
from clickscope.operators.facts import session_orders as _session_orders
from clickscope.plans import commerce, pages, traffic
from clickscope.plans.outputs import ensure_checkpoint_dir, read_if_present, write_table

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("sessions", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue_usd", T.DecimalType(38, 2)),
        T.StructField("refunds", T.LongType()),
        T.StructField("refunds_usd", T.DecimalType(38, 2)),
        T.StructField("day", T.DateType()),
    ]
)
DAILY_COLUMNS = ["day", "sessions", "orders", "revenue_usd", "refunds", "refunds_usd"]


def daily_metrics(sessions: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per date with a session start or a refund: sessions, their orders and revenue, refunds and amount."""
    facts = _session_orders(sessions, orders, ["created_at"])
    s = facts.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue_usd").cast("decimal(38,2)").alias("revenue_usd"),
    )
    r = (
        refunds.select("order_item_refund_id", "created_at", "refund_amount_usd")
        .dropDuplicates(["order_item_refund_id"])
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("refunds"), F.sum("refund_amount_usd").cast("decimal(38,2)").alias("refunds_usd"))
    )
    zero_money = F.lit(0).cast("decimal(38,2)")
    return s.join(r, "day", "full").select(
        "day",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue_usd", zero_money).alias("revenue_usd"),
        F.coalesce("refunds", F.lit(0)).cast("bigint").alias("refunds"),
        F.coalesce("refunds_usd", zero_money).alias("refunds_usd"),
    )


DAILY_METRICS_EXPORT_SQL = """
WITH o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM web_orders),
s AS (SELECT DISTINCT website_session_id, created_at FROM website_sessions),
per AS (SELECT s.website_session_id, s.created_at, COUNT(o.order_id) AS orders, COALESCE(SUM(o.price_usd), 0) AS rev
        FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id GROUP BY ALL),
d AS (SELECT CAST(created_at AS DATE) AS day, COUNT(*) AS sessions, SUM(orders) AS orders, SUM(rev) AS rev
      FROM per GROUP BY 1),
r AS (SELECT CAST(created_at AS DATE) AS day, COUNT(*) AS refunds, SUM(refund_amount_usd) AS amt
      FROM (SELECT DISTINCT order_item_refund_id, created_at, refund_amount_usd FROM order_item_refunds) GROUP BY 1)
SELECT COALESCE(d.day, r.day) AS day, CAST(COALESCE(d.sessions, 0) AS BIGINT) AS sessions,
       CAST(COALESCE(d.orders, 0) AS BIGINT) AS orders, CAST(COALESCE(d.rev, 0) AS DECIMAL(38,2)) AS revenue_usd,
       CAST(COALESCE(r.refunds, 0) AS BIGINT) AS refunds, CAST(COALESCE(r.amt, 0) AS DECIMAL(38,2)) AS refunds_usd
FROM d FULL JOIN r ON d.day = r.day
"""


def daily_metrics_export(
    sessions: DataFrame, orders: DataFrame, refunds: DataFrame, path: str, days_per_job: int = 366
) -> DataFrame:
    """Write ``daily_metrics`` to ``path/day=YYYY-MM-DD/`` folders, only for dates that are new or have changed.

    A date changes when rows for it arrive after its export: a late session, or an order or refund
    that counts for it.  The metrics are computed once and checkpointed to the cluster's checkpoint
    folder, then written ``days_per_job`` dates per job.  Returns the exported table read back from ``path``.
    """
    spark = sessions.sparkSession
    ensure_checkpoint_dir(spark)
    todo = daily_metrics(sessions, orders, refunds)
    written = read_if_present(spark, path, DAILY_SCHEMA)
    if written is not None:
        todo = todo.join(written, DAILY_COLUMNS, "left_anti")
    todo = todo.checkpoint()
    # One row per calendar date: the list of pending dates is small.
    pending = sorted(r["day"] for r in todo.select("day").collect())
    for i in range(0, len(pending), days_per_job):
        chunk = pending[i : i + days_per_job]
        (
            todo.where(F.col("day").isin(chunk))
            .repartition(F.col("day"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(path)
        )
    return spark.read.schema(DAILY_SCHEMA).parquet(path).select(*DAILY_COLUMNS)


def session_order_facts_table(sessions: DataFrame, orders: DataFrame, path: str) -> DataFrame:
    """Write the per-session order facts for later reports; returns the written table."""
    return write_table(traffic.session_order_facts(sessions, orders), path)


def session_page_facts_table(pageviews: DataFrame, path: str) -> DataFrame:
    """Write the per-session landing facts for later reports; returns the written table."""
    return write_table(pages.session_page_facts(pageviews), path)


def monthly_board_report_table(sessions: DataFrame, orders: DataFrame, path: str) -> DataFrame:
    """Write the monthly board report; returns the written table."""
    return write_table(traffic.monthly_board_report(sessions, orders), path).orderBy("yr", "mon")


def orphan_orders_audit_table(sessions: DataFrame, orders: DataFrame, path: str) -> DataFrame:
    """Write orphan order ids to ``path/orders`` for follow-up and return the monthly audit."""
    ids = write_table(commerce.orphan_orders(sessions, orders).select("order_id", SID, "created_at", "price_usd"), f"{path}/orders")
    return commerce.orphan_orders_audit(sessions, orders, orphans=ids)
