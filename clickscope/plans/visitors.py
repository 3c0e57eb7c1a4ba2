"""What becomes of visitors: who leaves the checkout, who comes back, who buys, and what they are worth.

A visitor can have very many sessions, so sessions and orders are summed down before they meet on the
visitor, with aggregates that Spark computes partly before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.cleaning import CLEAN_CHANNEL_SQL, CLEAN_PAGE_SQL, clean_channel, clean_page
from clickscope.functions.ratios import money_rate_half_up, rate_half_up
from clickscope.operators.facts import OID, PVID, SID, distinct_by_key, session_orders

CHECKOUT = ("/cart", "/shipping", "/billing", "/billing-2")


def _money(value: str | Column) -> Column:
    """A money sum; nothing to sum is 0.00."""
    return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)")


def abandoned_checkouts(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Visitors with a checkout view and no order since: where and when they left, and how many orders they have.

    A visitor's latest checkout view is found per session first, then per visitor, so it meets their
    orders as one row.  An order in the same second as the view counts as a later one.
    """
    views = pageviews.select(SID, "created_at", PVID, clean_page().alias("page")).where(F.col("page").isin(*CHECKOUT))
    latest = F.max(F.struct("created_at", PVID, "page")).alias("view")
    per_session = views.groupBy(SID).agg(latest)
    visits = per_session.join(distinct_by_key(sessions, SID, ["user_id"]), SID)
    left = visits.groupBy("user_id").agg(F.max(F.struct("view", SID)).alias("last"))
    bought = distinct_by_key(orders, OID, ["user_id", "created_at"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), F.max("created_at").alias("ordered_at"))
    open_carts = left.join(bought, "user_id", "left").where("ordered_at is null or ordered_at < last.view.created_at")
    return open_carts.select(
        "user_id",
        F.col(f"last.{SID}").alias(SID),
        F.col("last.view.page").alias("last_page"),
        F.col("last.view.created_at").alias("left_at"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("earlier_orders"),
    )


ABANDONED_CHECKOUTS_SQL = f"""
WITH v AS (
  SELECT s.user_id, p.website_session_id, p.website_pageview_id, p.created_at, {CLEAN_PAGE_SQL} AS page
  FROM (SELECT DISTINCT * FROM website_pageviews) p
  JOIN (SELECT DISTINCT website_session_id, user_id FROM website_sessions) s USING (website_session_id)
), latest AS (
  SELECT * FROM v WHERE page IN ('/cart', '/shipping', '/billing', '/billing-2')
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC, website_pageview_id DESC) = 1
)
SELECT user_id, website_session_id, page AS last_page, created_at AS left_at,
       (SELECT COUNT(DISTINCT order_id) FROM web_orders o WHERE o.user_id = latest.user_id) AS earlier_orders
FROM latest
WHERE NOT EXISTS (SELECT 1 FROM web_orders o WHERE o.user_id = latest.user_id AND o.created_at >= latest.created_at)
"""


def visitor_cohort_retention(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """For visitors of each first month: how many come back in each later month, and what they order in those visits.

    Sessions are summed per visitor and month, which leaves a visitor at most one row for each month.
    """
    facts = session_orders(sessions, orders, ["user_id", "created_at"])
    month = F.trunc(F.to_date("created_at"), "month")
    monthly = facts.groupBy("user_id", month.alias("month")).agg(F.sum("orders").alias("orders"), F.sum("revenue_usd").alias("revenue_usd"))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = F.months_between("month", "cohort_month").cast("bigint")
    cells = monthly.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_visitors"), F.sum("orders").cast("bigint").alias("orders"), _money("revenue_usd").alias("revenue_usd")
    )
    everyone = F.max("active_visitors").over(Window.partitionBy("cohort_month"))  # all of a cohort are active in its first month
    cells = cells.withColumn("cohort_visitors", everyone)
    return cells.select("cohort_month", "months_since", "cohort_visitors", "active_visitors", rate_half_up("active_visitors", "cohort_visitors", 4, 100).alias("retention_pct"), "orders", "revenue_usd")


VISITOR_COHORT_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT website_session_id, user_id, date_trunc('month', created_at)::DATE AS m FROM website_sessions),
c AS (SELECT user_id, MIN(m) AS cohort_month FROM s GROUP BY 1),
n AS (SELECT cohort_month, COUNT(*) AS cohort_visitors FROM c GROUP BY 1),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM web_orders),
t AS (SELECT cohort_month, datediff('month', cohort_month, m) AS months_since, COUNT(DISTINCT user_id) AS active,
             COUNT(order_id) AS orders, COALESCE(SUM(price_usd), 0) AS revenue
      FROM s JOIN c USING (user_id) LEFT JOIN o USING (website_session_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, cohort_visitors, active AS active_visitors,
       CAST((2000000 * active + cohort_visitors) // (2 * cohort_visitors) AS DOUBLE) / 10000 AS retention_pct,
       orders, CAST(revenue AS DECIMAL(38,2)) AS revenue_usd
FROM t JOIN n USING (cohort_month)
"""


def acquisition_channel_value(sessions: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """What the visitors won by each channel are worth: all their orders, margins and refunds.

    A visitor belongs to the channel of their first session.  Refunds are summed per order and orders
    per session, so each order and refund counts once.
    """
    returned = refunds.select("order_item_refund_id", OID, "refund_amount_usd").dropDuplicates(["order_item_refund_id"]).groupBy(OID).agg(F.sum("refund_amount_usd").alias("refunds"))
    placed = distinct_by_key(orders, OID, [SID, "price_usd", "cogs_usd"]).join(returned, OID, "left")
    totals = {"orders": F.count(OID), "revenue": F.sum("price_usd"), "margin": F.sum(F.col("price_usd") - F.col("cogs_usd")), "refunds": F.sum("refunds")}
    per_session = placed.groupBy(SID).agg(*(x.alias(k) for k, x in totals.items()))
    visits = distinct_by_key(sessions, SID, ["user_id", "created_at", "utm_source", "http_referer"])
    visits = visits.select(SID, "user_id", F.struct("created_at", SID, clean_channel().alias("channel")).alias("visit")).join(per_session, SID, "left")
    visitors = visits.groupBy("user_id").agg(F.min("visit").alias("first"), *(F.sum(k).alias(k) for k in totals))
    value = visitors.groupBy("first.channel").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("orders") > 0).alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        *(_money(k).alias(f"{k}_usd") for k in ("revenue", "margin", "refunds")),
    )
    net = (F.col("margin_usd") - F.col("refunds_usd")).cast("decimal(38,2)")
    value = value.withColumn("net_margin_usd", net)
    rate = money_rate_half_up(F.abs("net_margin_usd"), "visitors")
    signed = F.when((F.col("net_margin_usd") < 0) & (rate > 0), -rate).otherwise(rate)
    return value.select("channel", "visitors", "buyers", "orders", "revenue_usd", "margin_usd", "refunds_usd", "net_margin_usd", signed.alias("net_margin_per_visitor"))


ACQUISITION_CHANNEL_VALUE_SQL = f"""
WITH s AS (SELECT DISTINCT website_session_id, user_id, created_at, {CLEAN_CHANNEL_SQL} AS channel FROM website_sessions),
f AS (SELECT user_id, channel FROM s QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) = 1),
r AS (SELECT order_id, SUM(refund_amount_usd) AS amount FROM (SELECT DISTINCT * FROM order_item_refunds) GROUP BY 1),
o AS (SELECT s.user_id, o.order_id, price_usd, price_usd - cogs_usd AS margin, COALESCE(r.amount, 0) AS refund
      FROM (SELECT DISTINCT * FROM web_orders) o JOIN (SELECT website_session_id, user_id FROM s) s USING (website_session_id) LEFT JOIN r USING (order_id)),
t AS (SELECT channel, COUNT(DISTINCT f.user_id) AS visitors, COUNT(DISTINCT o.user_id) AS buyers, COUNT(order_id) AS orders,
             COALESCE(SUM(price_usd), 0) AS revenue, COALESCE(SUM(margin), 0) AS margin, COALESCE(SUM(refund), 0) AS refunds
      FROM f LEFT JOIN o USING (user_id) GROUP BY 1)
SELECT channel, visitors, buyers, orders, CAST(revenue AS DECIMAL(38,2)) AS revenue_usd, CAST(margin AS DECIMAL(38,2)) AS margin_usd,
       CAST(refunds AS DECIMAL(38,2)) AS refunds_usd, CAST(margin - refunds AS DECIMAL(38,2)) AS net_margin_usd,
       CAST(sign(margin - refunds) * ((CAST(abs(margin - refunds) * 100 AS HUGEINT) * 200 + visitors) // (2 * visitors)) AS DOUBLE) / 10000 AS net_margin_per_visitor
FROM t
"""


def time_to_first_order(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """The estimated share of visitors who have ordered so many days after their first visit.

    This is the product-limit estimate: visitors without an order count as long as they could be
    watched, up to the latest session's date.  The windows run over one row for each number of days.
    """
    first_order = distinct_by_key(orders, OID, [SID, "created_at"]).groupBy(SID).agg(F.min("created_at").alias("ordered_at"))
    visits = distinct_by_key(sessions, SID, ["user_id", "created_at"]).join(first_order, SID, "left")
    visitors = visits.groupBy("user_id").agg(F.to_date(F.min("created_at")).alias("came"), F.to_date(F.min("ordered_at")).alias("ordered"))
    end = sessions.agg(F.to_date(F.max("created_at"))).scalar()
    days = F.greatest(F.datediff(F.coalesce("ordered", end), "came"), F.lit(0)).cast("bigint")
    daily = visitors.groupBy(days.alias("days")).agg(F.count(F.lit(1)).alias("watched"), F.count("ordered").alias("first_orders"))
    by_day = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = daily.withColumn("at_risk", F.sum("watched").over(Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    waiting = F.product(1 - F.col("first_orders") / F.col("at_risk")).over(by_day)
    daily = daily.withColumn("ordered_pct", 100 * (1 - waiting)).where("first_orders > 0")
    return daily.select(F.col("days").alias("days_since_first_visit"), "at_risk", "first_orders", "ordered_pct")


TIME_TO_FIRST_ORDER_SQL = """
WITH s AS (SELECT DISTINCT website_session_id, user_id, created_at FROM website_sessions),
v AS (SELECT s.user_id, MIN(s.created_at)::DATE AS came, MIN(o.created_at)::DATE AS ordered
      FROM s LEFT JOIN web_orders o USING (website_session_id) GROUP BY 1),
d AS (SELECT GREATEST(COALESCE(ordered, (SELECT MAX(created_at)::DATE FROM s)) - came, 0) AS days, ordered FROM v),
e AS (SELECT days, COUNT(ordered) AS first_orders, (SELECT COUNT(*) FROM d x WHERE x.days >= d.days) AS at_risk FROM d GROUP BY 1 HAVING COUNT(ordered) > 0)
SELECT days AS days_since_first_visit, at_risk, first_orders,
       100 * (1 - (SELECT product(1 - x.first_orders / x.at_risk) FROM e x WHERE x.days <= e.days)) AS ordered_pct
FROM e
"""
