"""Order, product and refund reports: profit, product sales, cross-sell, refund latency, orphans.

Orders and refunds are deduplicated on their keys before any sum, so a row
delivered twice never adds its money twice.  Sums stay exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.calendar import month_of, wall_seconds, year_of
from clickscope.functions.ratios import rate_half_up
from clickscope.operators.facts import OID, SID

MONEY = "decimal(38,2)"


def _money_sum(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _month_keys() -> list[Column]:
    return [year_of("created_at").alias("yr"), month_of("created_at").alias("mon")]


def monthly_profit(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per month with an order or a refund: orders, revenue, cost, margin, refunds and net margin."""
    o = (
        orders.select(OID, "created_at", "price_usd", "cogs_usd")
        .dropDuplicates([OID])
        .groupBy(*_month_keys())
        .agg(F.count(F.lit(1)).alias("orders"), _money_sum("price_usd").alias("revenue_usd"), _money_sum("cogs_usd").alias("cogs_usd"))
    )
    r = (
        refunds.select("order_item_refund_id", "created_at", "refund_amount_usd")
        .dropDuplicates(["order_item_refund_id"])
        .groupBy(*_month_keys())
        .agg(_money_sum("refund_amount_usd").alias("refunds_usd"))
    )
    j = o.join(r, ["yr", "mon"], "full")
    zero = F.lit(0).cast(MONEY)
    rev, cogs, ref = (F.coalesce(F.col(c), zero) for c in ("revenue_usd", "cogs_usd", "refunds_usd"))
    return j.select(
        "yr",
        "mon",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        rev.alias("revenue_usd"),
        cogs.alias("cogs_usd"),
        (rev - cogs).cast(MONEY).alias("margin_usd"),
        ref.alias("refunds_usd"),
        (rev - cogs - ref).cast(MONEY).alias("net_margin_usd"),
    ).orderBy("yr", "mon")


MONTHLY_PROFIT_SQL = """
WITH o AS (
  SELECT year(created_at) AS yr, month(created_at) AS mon, COUNT(*) AS orders,
         SUM(price_usd) AS revenue, SUM(cogs_usd) AS cogs
  FROM (SELECT DISTINCT order_id, created_at, price_usd, cogs_usd FROM web_orders) GROUP BY 1, 2),
r AS (
  SELECT year(created_at) AS yr, month(created_at) AS mon, SUM(refund_amount_usd) AS refunds
  FROM (SELECT DISTINCT order_item_refund_id, created_at, refund_amount_usd FROM order_item_refunds) GROUP BY 1, 2)
SELECT CAST(COALESCE(o.yr, r.yr) AS BIGINT) AS yr, CAST(COALESCE(o.mon, r.mon) AS BIGINT) AS mon,
       CAST(COALESCE(o.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(o.revenue, 0) AS DECIMAL(38,2)) AS revenue_usd,
       CAST(COALESCE(o.cogs, 0) AS DECIMAL(38,2)) AS cogs_usd,
       CAST(COALESCE(o.revenue, 0) - COALESCE(o.cogs, 0) AS DECIMAL(38,2)) AS margin_usd,
       CAST(COALESCE(r.refunds, 0) AS DECIMAL(38,2)) AS refunds_usd,
       CAST(COALESCE(o.revenue, 0) - COALESCE(o.cogs, 0) - COALESCE(r.refunds, 0) AS DECIMAL(38,2)) AS net_margin_usd
FROM o FULL JOIN r ON o.yr = r.yr AND o.mon = r.mon
"""


def _refunds_per_line(refunds: DataFrame) -> DataFrame:
    return (
        refunds.select("order_item_refund_id", "order_item_id", "refund_amount_usd", "created_at")
        .dropDuplicates(["order_item_refund_id"])
    )


def product_monthly_sales(order_items: DataFrame, refunds: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and month of sale: lines sold, revenue, margin, refunded lines, refund amount and rate %."""
    per_line = _refunds_per_line(refunds).groupBy("order_item_id").agg(_money_sum("refund_amount_usd").alias("refund_usd"))
    lines = order_items.select("order_item_id", "created_at", "product_id", "price_usd", "cogs_usd").join(
        per_line, "order_item_id", "left"
    )
    g = lines.groupBy("product_id", *_month_keys()).agg(
        F.count(F.lit(1)).alias("units"),
        _money_sum("price_usd").alias("revenue_usd"),
        _money_sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd"),
        F.count_if(F.col("refund_usd").isNotNull()).alias("refunded_units"),
        _money_sum("refund_usd").alias("refund_usd"),
    )
    names = products.select("product_id", "product_name").dropDuplicates(["product_id"])
    return g.join(names, "product_id", "left").select(
        "product_id",
        "product_name",
        "yr",
        "mon",
        "units",
        "revenue_usd",
        "margin_usd",
        "refunded_units",
        "refund_usd",
        rate_half_up("refunded_units", "units", 4, 100).alias("refund_rate_pct"),
    ).orderBy("product_id", "yr", "mon")


PRODUCT_MONTHLY_SALES_SQL = """
WITH r AS (
  SELECT order_item_id, SUM(refund_amount_usd) AS refund
  FROM (SELECT DISTINCT order_item_refund_id, order_item_id, refund_amount_usd FROM order_item_refunds)
  GROUP BY 1),
g AS (
  SELECT i.product_id, year(i.created_at) AS yr, month(i.created_at) AS mon, COUNT(*) AS units,
         SUM(i.price_usd) AS revenue, SUM(i.price_usd - i.cogs_usd) AS margin,
         COUNT(r.order_item_id) AS refunded_units, COALESCE(SUM(r.refund), 0) AS refund
  FROM order_items i LEFT JOIN r ON r.order_item_id = i.order_item_id
  GROUP BY 1, 2, 3)
SELECT g.product_id, p.product_name, CAST(yr AS BIGINT) AS yr, CAST(mon AS BIGINT) AS mon, units,
       CAST(revenue AS DECIMAL(38,2)) AS revenue_usd, CAST(margin AS DECIMAL(38,2)) AS margin_usd,
       refunded_units, CAST(refund AS DECIMAL(38,2)) AS refund_usd,
       CAST((2000000 * CAST(refunded_units AS HUGEINT) + units) // (2 * units) AS DOUBLE) / 10000 AS refund_rate_pct
FROM g LEFT JOIN products p ON p.product_id = g.product_id
"""


def cross_sell_pairs(order_items: DataFrame) -> DataFrame:
    """Orders per (primary product, add-on product); NULL add-on for orders without one."""
    primary = order_items.where(F.col("is_primary_item") == 1).select(OID, F.col("product_id").alias("primary_product_id"))
    addons = order_items.where(F.col("is_primary_item") == 0).select(OID, F.col("product_id").alias("cross_sell_product_id"))
    return (
        primary.join(addons, OID, "left")
        .groupBy("primary_product_id", "cross_sell_product_id")
        .agg(F.count_distinct(OID).alias("orders"))
        .orderBy("primary_product_id", F.asc_nulls_first("cross_sell_product_id"))
    )


CROSS_SELL_PAIRS_SQL = """
SELECT p.product_id AS primary_product_id, a.product_id AS cross_sell_product_id, COUNT(DISTINCT p.order_id) AS orders
FROM order_items p LEFT JOIN order_items a ON a.order_id = p.order_id AND a.is_primary_item = 0
WHERE p.is_primary_item = 1
GROUP BY 1, 2
"""


def product_launch_cross_sell(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """How often each primary product sells with an add-on, before and from the launch day of every later product.

    An order's day is that of its earliest line.  Orders are first counted per day and primary
    product, so only those small counts meet the launch dates.
    """
    lines = order_items.groupBy(OID).agg(
        F.to_date(F.min("created_at")).alias("sold_on"),
        F.collect_set(F.when(F.col("is_primary_item") == 1, F.col("product_id"))).alias("primaries"),
        F.coalesce(F.bool_or(F.col("is_primary_item") == 0), F.lit(False)).alias("cross_sold"),
    )
    daily = lines.select("sold_on", "cross_sold", F.explode("primaries").alias("primary_product_id"))
    daily = daily.groupBy("primary_product_id", "sold_on").agg(F.count(F.lit(1)).alias("orders"), F.count_if("cross_sold").alias("cross_sold"))
    launches = products.groupBy(F.col("product_id").alias("new_product_id")).agg(F.to_date(F.min("created_at")).alias("launch_date"))
    launches = launches.crossJoin(launches.agg(F.min("launch_date").alias("opened"))).where("launch_date > opened").drop("opened")
    before = F.col("sold_on") < F.col("launch_date")

    def total(counted: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(counted))), F.lit(0))

    sums = daily.crossJoin(launches).groupBy("new_product_id", "primary_product_id", "launch_date").agg(
        *(total(c, w).alias(f"{c}_{n}") for n, w in (("before", before), ("after", ~before)) for c in ("orders", "cross_sold"))
    )
    rates = {n: rate_half_up(f"cross_sold_{n}", f"orders_{n}", 4, 100).alias(f"rate_{n}_pct") for n in ("before", "after")}
    return sums.select("new_product_id", "primary_product_id", "launch_date", "orders_before", "cross_sold_before", rates["before"], "orders_after", "cross_sold_after", rates["after"])


PRODUCT_LAUNCH_CROSS_SELL_SQL = """
WITH sold AS (
  SELECT order_id, CAST(MIN(created_at) AS DATE) AS sold_on, BOOL_OR(is_primary_item = 0) AS cross_sold FROM order_items GROUP BY 1
), counted AS (
  SELECT DISTINCT order_id, product_id AS primary_product_id, sold_on, COALESCE(cross_sold, FALSE) AS cross_sold
  FROM order_items JOIN sold USING (order_id) WHERE is_primary_item = 1
), launched AS (
  SELECT product_id AS new_product_id, CAST(MIN(created_at) AS DATE) AS launch_date FROM products GROUP BY 1
  HAVING CAST(MIN(created_at) AS DATE) > (SELECT MIN(CAST(created_at AS DATE)) FROM products)
), t AS (
  SELECT new_product_id, primary_product_id, launch_date,
         COUNT(*) FILTER (WHERE sold_on < launch_date) AS ob, COUNT(*) FILTER (WHERE sold_on < launch_date AND cross_sold) AS cb,
         COUNT(*) FILTER (WHERE sold_on >= launch_date) AS oa, COUNT(*) FILTER (WHERE sold_on >= launch_date AND cross_sold) AS ca
  FROM counted CROSS JOIN launched GROUP BY 1, 2, 3
)
SELECT new_product_id, primary_product_id, launch_date,
       ob AS orders_before, cb AS cross_sold_before, CAST((2000000 * cb + ob) // NULLIF(2 * ob, 0) AS DOUBLE) / 10000 AS rate_before_pct,
       oa AS orders_after, ca AS cross_sold_after, CAST((2000000 * ca + oa) // NULLIF(2 * oa, 0) AS DOUBLE) / 10000 AS rate_after_pct
FROM t
"""


def refund_latency_by_product(order_items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per product with refunds: refund count, amount, and mean days from sale to refund."""
    r = _refunds_per_line(refunds).withColumnRenamed("created_at", "refunded_at")
    lines = order_items.select("order_item_id", "product_id", F.col("created_at").alias("sold_at"))
    j = r.join(lines, "order_item_id", "inner")
    secs = wall_seconds("sold_at", "refunded_at")
    return j.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("refunds"),
        _money_sum("refund_amount_usd").alias("refund_usd"),
        (F.avg(secs.cast("double")) / 86400.0).alias("avg_days"),
    ).orderBy("product_id")


REFUND_LATENCY_BY_PRODUCT_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_item_refunds)
SELECT i.product_id, COUNT(*) AS refunds, CAST(SUM(r.refund_amount_usd) AS DECIMAL(38,2)) AS refund_usd,
       AVG(CAST(epoch(r.created_at) - epoch(i.created_at) AS DOUBLE)) / 86400.0 AS avg_days
FROM r JOIN order_items i ON i.order_item_id = r.order_item_id
GROUP BY 1
"""


def orphan_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders whose session id never occurs in the session feed."""
    o = orders.select(OID, SID, "created_at", "price_usd").dropDuplicates([OID])
    known = sessions.select(SID)
    return o.join(known, SID, "left_anti")


def orphan_orders_audit(sessions: DataFrame, orders: DataFrame, orphans: DataFrame | None = None) -> DataFrame:
    """Per month of order time with orphans: orphan orders, their revenue, and all orders that month."""
    orphans = orphan_orders(sessions, orders) if orphans is None else orphans
    bad = orphans.groupBy(*_month_keys()).agg(
        F.count(F.lit(1)).alias("orphan_orders"), _money_sum("price_usd").alias("orphan_revenue_usd")
    )
    every = orders.groupBy(*_month_keys()).agg(F.count_distinct(OID).alias("all_orders"))
    return bad.join(every, ["yr", "mon"], "left").orderBy("yr", "mon")


ORPHAN_ORDERS_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT order_id, website_session_id, created_at, price_usd FROM web_orders),
orphan AS (SELECT * FROM o WHERE website_session_id NOT IN (SELECT website_session_id FROM website_sessions)),
b AS (SELECT year(created_at) AS yr, month(created_at) AS mon, COUNT(*) AS orphan_orders,
             SUM(price_usd) AS rev FROM orphan GROUP BY 1, 2),
a AS (SELECT year(created_at) AS yr, month(created_at) AS mon, COUNT(*) AS all_orders FROM o GROUP BY 1, 2)
SELECT CAST(b.yr AS BIGINT) AS yr, CAST(b.mon AS BIGINT) AS mon, b.orphan_orders,
       CAST(b.rev AS DECIMAL(38,2)) AS orphan_revenue_usd, a.all_orders
FROM b JOIN a ON a.yr = b.yr AND a.mon = b.mon
"""
