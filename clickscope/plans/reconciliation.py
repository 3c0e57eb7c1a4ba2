"""Do the feed's tables agree with each other?

Every record is held against the tables that should know it: orders against their lines, thank-you
views and visitors, lines against orders and refunds, and refunds against lines.  Each table is first
reduced to one row per key, so the joins don't multiply rows, and all checks of a table share its joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.operators.facts import OID, SID, URL, distinct_by_key
from clickscope.plans.journeys import THANK_YOU
from clickscope.plans.outputs import ensure_checkpoint_dir, write_table

LINE, REFUND = "order_item_id", "order_item_refund_id"
CHECKS = ["line_order", "line_refund", "order_lines", "order_primary", "order_thank_you", "order_visitor", "refund_line", "thank_you_order"]


def _outcomes(records: DataFrame, key: str, **checks: Column) -> DataFrame:
    """``check_name``, ``record_id`` and ``failed`` for every record and check; a NULL statement doesn't concern the record."""
    told = F.array(*(F.struct(F.lit(name).alias("check_name"), F.col(key).alias("record_id"), (~holds).alias("failed")) for name, holds in checks.items()))
    return records.select(F.explode(told).alias("told")).select("told.*").where("failed is not null")


def checked_records(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, order_items: DataFrame, refunds: DataFrame) -> DataFrame:
    """The outcome of every check for every record that it examines."""
    orders = distinct_by_key(orders, OID, [SID, "user_id", "primary_product_id", "items_purchased", "price_usd", "cogs_usd"])
    lines = distinct_by_key(order_items, LINE, [OID, "product_id", "is_primary_item", "price_usd", "cogs_usd"])
    refunds = distinct_by_key(refunds, REFUND, [LINE, OID, "refund_amount_usd"])
    primary = F.col("is_primary_item") == 1
    held = lines.groupBy(OID).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price_usd").alias("lines_price"),
        F.sum("cogs_usd").alias("lines_cogs"),
        F.count_if(primary).alias("primaries"),
        F.max(F.when(primary, F.col("product_id"))).alias("primary_line"),
    )
    thanked = pageviews.where(F.col(URL).startswith(THANK_YOU)).select(SID).distinct().withColumn("thanked", F.lit(True))
    visitors = distinct_by_key(sessions, SID, ["user_id"]).withColumnRenamed("user_id", "session_user")

    def all_of(*conditions: Column) -> Column:
        return F.coalesce(F.lit(True) if not conditions else conditions[0] if len(conditions) == 1 else conditions[0] & all_of(*conditions[1:]), F.lit(False))

    known = orders.join(held, OID, "left").join(thanked, SID, "left").join(visitors, SID, "left")
    of_orders = _outcomes(
        known,
        OID,
        order_lines=all_of(F.col("lines") == F.col("items_purchased"), F.col("lines_price") == F.col("price_usd"), F.col("lines_cogs") == F.col("cogs_usd")),
        order_primary=all_of(F.col("primaries") == 1, F.col("primary_line") == F.col("primary_product_id")),
        order_thank_you=all_of(F.col("thanked")),
        order_visitor=F.col("session_user") == F.col("user_id"),
    )
    ordering = orders.select(SID).distinct().withColumn("ordered", F.lit(True))
    of_sessions = _outcomes(thanked.join(ordering, SID, "left"), SID, thank_you_order=all_of(F.col("ordered")))
    placed = orders.select(OID, F.lit(True).alias("placed"))
    refunded = refunds.groupBy(LINE).agg(F.sum("refund_amount_usd").alias("refunded"))
    of_lines = _outcomes(
        lines.join(placed, OID, "left").join(refunded, LINE, "left"),
        LINE,
        line_order=all_of(F.col("placed")),
        line_refund=F.coalesce(F.col("refunded") <= F.col("price_usd"), F.lit(True)),
    )
    named = lines.select(LINE, F.col(OID).alias("line_order"))
    of_refunds = _outcomes(refunds.join(named, LINE, "left"), REFUND, refund_line=all_of(F.col("line_order") == F.col(OID)))
    return of_orders.unionByName(of_sessions).unionByName(of_lines).unionByName(of_refunds)


def feed_reconciliation(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, order_items: DataFrame, refunds: DataFrame, path: str) -> DataFrame:
    """Per check, how many records it examined and how many fail it; the failing keys are written to ``path``.

    The written table has ``check_name`` and ``record_id``: an order, order line, refund or session id,
    as the check's name says.
    """
    spark = sessions.sparkSession
    ensure_checkpoint_dir(spark)
    outcomes = checked_records(sessions, pageviews, orders, order_items, refunds).checkpoint()
    write_table(outcomes.where("failed").select("check_name", "record_id"), path)
    names = spark.createDataFrame([(x,) for x in CHECKS], "check_name string")
    counts = outcomes.groupBy("check_name").agg(F.count(F.lit(1)).alias("checked"), F.count_if("failed").alias("failed"))
    zero = F.lit(0).cast("bigint")
    return names.join(counts, "check_name", "left").select("check_name", F.coalesce("checked", zero).alias("checked"), F.coalesce("failed", zero).alias("failed"))


FEED_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM web_orders), l AS (SELECT DISTINCT * FROM order_items),
r AS (SELECT DISTINCT * FROM order_item_refunds), s AS (SELECT DISTINCT website_session_id, user_id FROM website_sessions),
ty AS (SELECT DISTINCT website_session_id AS sid FROM website_pageviews WHERE pageview_url LIKE '/thank-you-for-your-order%'),
checks AS (
  SELECT 'order_lines' AS check_name, EXISTS (
      SELECT 1 FROM l WHERE l.order_id = o.order_id
      HAVING COUNT(*) = o.items_purchased AND SUM(l.price_usd) = o.price_usd AND SUM(l.cogs_usd) = o.cogs_usd) AS ok FROM o
  UNION ALL SELECT 'order_primary', (SELECT COUNT(*) FROM l WHERE l.order_id = o.order_id AND is_primary_item = 1) = 1
      AND EXISTS (SELECT 1 FROM l WHERE l.order_id = o.order_id AND is_primary_item = 1 AND product_id = o.primary_product_id) FROM o
  UNION ALL SELECT 'order_thank_you', website_session_id IN (SELECT sid FROM ty) FROM o
  UNION ALL SELECT 'order_visitor', s.user_id = o.user_id FROM o JOIN s USING (website_session_id)
  UNION ALL SELECT 'thank_you_order', sid IN (SELECT website_session_id FROM o) FROM ty
  UNION ALL SELECT 'line_order', order_id IN (SELECT order_id FROM o) FROM l
  UNION ALL SELECT 'line_refund', COALESCE((SELECT SUM(refund_amount_usd) FROM r WHERE r.order_item_id = l.order_item_id), 0) <= price_usd FROM l
  UNION ALL SELECT 'refund_line', EXISTS (SELECT 1 FROM l WHERE l.order_item_id = r.order_item_id AND l.order_id = r.order_id) FROM r),
names AS (SELECT unnest(['line_order', 'line_refund', 'order_lines', 'order_primary', 'order_thank_you', 'order_visitor', 'refund_line', 'thank_you_order']) AS check_name)
SELECT check_name, COUNT(ok) AS checked, COUNT(*) FILTER (WHERE NOT ok) AS failed
FROM names LEFT JOIN checks USING (check_name) GROUP BY 1
"""
