"""Why the numbers moved: conversion from month to month, refunds still to come, and what was known about a visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.cleaning import CLEAN_CHANNEL_SQL, CLEAN_PAGE_SQL, clean_channel, clean_page
from clickscope.functions.scopes import before, ntz
from clickscope.operators.facts import OID, PVID, SID, distinct_by_key, session_orders


def conversion_change_drivers(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """How much of each month's change in conversion comes from the traffic mix, and how much from each kind of traffic.

    A kind is a channel and device.  Months are compared with the latest earlier month that has
    sessions; a month's effects add up to its whole change, in percentage points.
    """
    facts = session_orders(sessions, orders, ["created_at", "utm_source", "http_referer", "device_type"])
    month = F.trunc(F.to_date("created_at"), "month")
    cells = facts.groupBy(month.alias("month"), clean_channel().alias("channel"), "device_type")
    cells = cells.agg(F.count(F.lit(1)).alias("n"), F.sum("orders").cast("bigint").alias("x"))
    months = cells.groupBy("month").agg(F.sum("n").alias("all_n"), F.sum("x").alias("all_x"))
    in_order = Window.orderBy("month")  # one row for each month
    pairs = months.select("month", "all_n", "all_x", *(F.lag(c).over(in_order).alias(f"previous_{c}") for c in ("month", "all_n", "all_x"))).where("previous_month is not null")
    # Each cell counts for its own month and, as the earlier one, for the month after.
    now = cells.join(pairs.select("month"), "month").select("month", "channel", "device_type", "n", "x", F.lit(0).alias("pn"), F.lit(0).alias("px"))
    earlier = cells.withColumnRenamed("month", "previous_month").join(pairs.select("month", "previous_month"), "previous_month")
    earlier = earlier.select("month", "channel", "device_type", F.lit(0).alias("n"), F.lit(0).alias("x"), F.col("n").alias("pn"), F.col("x").alias("px"))
    both = now.unionByName(earlier).groupBy("month", "channel", "device_type").agg(*(F.sum(c).cast("bigint").alias(c) for c in ("n", "x", "pn", "px"))).join(pairs, "month")
    share, previous_share = F.col("n") / F.col("all_n"), F.col("pn") / F.col("previous_all_n")
    own, previous_own = F.try_divide("x", "n"), F.try_divide("px", "pn")
    rate, previous_rate = F.coalesce(own, previous_own), F.coalesce(previous_own, own)
    overall = (F.col("all_x") / F.col("all_n") + F.col("previous_all_x") / F.col("previous_all_n")) / 2
    return both.select(
        "month",
        "channel",
        "device_type",
        F.col("n").alias("sessions"),
        F.col("x").alias("orders"),
        F.col("pn").alias("previous_sessions"),
        F.col("px").alias("previous_orders"),
        (100 * (share - previous_share) * ((rate + previous_rate) / 2 - overall)).alias("mix_effect_pct"),
        (100 * (share + previous_share) / 2 * (rate - previous_rate)).alias("rate_effect_pct"),
    )


CONVERSION_CHANGE_DRIVERS_SQL = f"""
WITH s AS (SELECT DISTINCT website_session_id, date_trunc('month', created_at)::DATE AS month, {CLEAN_CHANNEL_SQL} AS channel, device_type FROM website_sessions),
o AS (SELECT website_session_id, COUNT(DISTINCT order_id) AS x FROM web_orders GROUP BY 1),
c AS (SELECT month, channel, device_type, COUNT(*) AS n, COALESCE(SUM(x), 0) AS x FROM s LEFT JOIN o USING (website_session_id) GROUP BY 1, 2, 3),
m AS (SELECT month, SUM(n) AS n, SUM(x) AS x, LAG(month) OVER w AS pm, LAG(SUM(n)) OVER w AS pn, LAG(SUM(x)) OVER w AS px FROM c GROUP BY 1 WINDOW w AS (ORDER BY month)),
k AS (SELECT DISTINCT m.month, m.pm, m.n AS an, m.x AS ax, m.pn AS pan, m.px AS pax, c.channel, c.device_type FROM m JOIN c ON c.month IN (m.month, m.pm) WHERE pm IS NOT NULL),
j AS (SELECT k.*, COALESCE(a.n, 0) AS n, COALESCE(a.x, 0) AS x, COALESCE(b.n, 0) AS pn, COALESCE(b.x, 0) AS px,
             COALESCE(a.x / a.n, b.x / b.n) AS r, COALESCE(b.x / b.n, a.x / a.n) AS pr
      FROM k LEFT JOIN c a ON a.month = k.month AND a.channel = k.channel AND a.device_type IS NOT DISTINCT FROM k.device_type
      LEFT JOIN c b ON b.month = k.pm AND b.channel = k.channel AND b.device_type IS NOT DISTINCT FROM k.device_type)
SELECT month, channel, device_type, n::BIGINT AS sessions, x::BIGINT AS orders, pn::BIGINT AS previous_sessions, px::BIGINT AS previous_orders,
       100 * (n / an - pn / pan) * ((r + pr) / 2 - (ax / an + pax / pan) / 2) AS mix_effect_pct,
       100 * (n / an + pn / pan) / 2 * (r - pr) AS rate_effect_pct
FROM j
"""


def refund_reserve(order_items: DataFrame, refunds: DataFrame, as_of: str = "2012-11-27") -> DataFrame:
    """Per month of sale: sales, refunds so far, and refunds still to expect, as known at midnight of ``as_of``.

    Lines and refunds are summed per day and lag first.  The share of sales refunded after k days is
    taken from the sales that are at least k days old; what a day's sales still expect is the sum of
    those shares over the lags that lie ahead of it.
    """
    age = F.datediff(F.lit(as_of).cast("date"), F.to_date("created_at"))  # days from the sale to as_of
    lines = distinct_by_key(order_items, "order_item_id", ["created_at", "price_usd"], before("created_at", as_of)).withColumn("age", age)
    returned = distinct_by_key(refunds, "order_item_refund_id", ["order_item_id", "created_at", "refund_amount_usd"], before("created_at", as_of))
    returned = returned.select("order_item_id", F.to_date("created_at").alias("refunded_on"), "refund_amount_usd")
    lag = F.greatest(F.datediff("refunded_on", F.to_date("created_at")), F.lit(0))
    refunded = returned.join(lines, "order_item_id").groupBy("age", F.to_date("created_at").alias("day"), lag.alias("lag")).agg(F.sum("refund_amount_usd").alias("refunded"))
    daily = lines.groupBy("age", F.to_date("created_at").alias("day")).agg(F.sum("price_usd").alias("sales"))
    # From here on there is one row for each day, age or lag.  A lag's rate counts sales older than it.
    marks = daily.select(F.col("age").alias("at"), "sales", F.lit(None).cast("decimal(38,2)").alias("refunded"))
    lags = refunded.groupBy("lag").agg(F.sum("refunded").cast("decimal(38,2)").alias("refunded"))
    marks = marks.unionByName(lags.select(F.col("lag").alias("at"), F.lit(None).cast("decimal(38,2)").alias("sales"), "refunded")).groupBy("at").agg(F.sum("sales").alias("sales"), F.sum("refunded").alias("refunded"))
    older = Window.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    rate = F.coalesce(F.try_divide(F.col("refunded").cast("double"), F.sum("sales").over(older).cast("double")), F.lit(0.0))
    ahead = Window.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_come = marks.withColumn("rate", rate).select(F.col("at").alias("age"), F.sum("rate").over(ahead).alias("to_come"))
    so_far = refunded.groupBy("day").agg(F.sum("refunded").alias("refunded"))
    days = daily.join(to_come, "age").join(so_far, "day", "left")
    return days.groupBy(F.trunc("day", "month").alias("sale_month")).agg(
        F.sum("sales").cast("decimal(38,2)").alias("sales_usd"),
        F.coalesce(F.sum("refunded"), F.lit(0)).cast("decimal(38,2)").alias("refunded_usd"),
        F.sum(F.col("sales").cast("double") * F.col("to_come")).alias("expected_refunds_usd"),
    )


REFUND_RESERVE_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, created_at::DATE AS day, price_usd FROM order_items WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'),
r AS (SELECT DISTINCT order_item_refund_id, order_item_id, created_at::DATE AS on_day, refund_amount_usd FROM order_item_refunds WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'),
x AS (SELECT l.day, GREATEST(on_day - day, 0) AS lag, refund_amount_usd AS usd FROM r JOIN l USING (order_item_id)),
k AS (SELECT lag, COALESCE(SUM(usd) / nullif((SELECT SUM(price_usd) FROM l WHERE day + x.lag::INT < DATE '2012-11-27'), 0), 0)::DOUBLE AS rate FROM x GROUP BY 1),
d AS (SELECT day, SUM(price_usd) AS sales FROM l GROUP BY 1)
SELECT date_trunc('month', day)::DATE AS sale_month, CAST(SUM(sales) AS DECIMAL(38,2)) AS sales_usd,
       CAST(COALESCE(SUM((SELECT SUM(usd) FROM x WHERE x.day = d.day)), 0) AS DECIMAL(38,2)) AS refunded_usd,
       SUM(sales::DOUBLE * COALESCE((SELECT SUM(rate) FROM k WHERE d.day + k.lag::INT >= DATE '2012-11-27'), 0)) AS expected_refunds_usd
FROM d GROUP BY 1
"""
