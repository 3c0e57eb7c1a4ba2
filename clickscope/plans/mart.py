"""One cleaned table of sessions that later reports share, and a report that reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.cleaning import CLEAN_CHANNEL_SQL, CLEAN_PAGE_SQL, clean_channel, clean_label, clean_page
from clickscope.operators.facts import SID, session_orders, session_views


def clean_sessions(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row for each session: clean source, campaign, channel and landing page, with its views, orders and revenue.

    The landing page is that of the session's lowest view id.  Sessions without views have none, and 0 views.
    """
    facts = session_orders(sessions, orders, ["created_at", "user_id", "device_type", "utm_source", "utm_campaign", "http_referer"])
    views = session_views(pageviews).select(SID, clean_page("landing_page").alias("landing_page"), F.col("pageview_count").alias("views"))
    return facts.join(views, SID, "left").select(
        SID,
        "created_at",
        "user_id",
        "device_type",
        clean_label("utm_source").alias("utm_source"),
        clean_label("utm_campaign").alias("utm_campaign"),
        clean_channel().alias("channel"),
        "landing_page",
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        "orders",
        "revenue_usd",
    )


def channel_landing_results(mart: DataFrame) -> DataFrame:
    """Sessions, bounces, orders and revenue for each channel, campaign and landing page of ``clean_sessions``."""
    return mart.groupBy("channel", "utm_campaign", "landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("views") == 1).alias("bounced_sessions"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue_usd").cast("decimal(38,2)").alias("revenue_usd"),
    )


CLEAN_SESSION_MART_SQL = f"""
WITH s AS (SELECT DISTINCT website_session_id, {CLEAN_CHANNEL_SQL} AS channel, nullif(lower(trim(utm_campaign, ' ')), '') AS utm_campaign FROM website_sessions),
p AS (SELECT DISTINCT website_session_id, website_pageview_id, {CLEAN_PAGE_SQL} AS page FROM website_pageviews),
v AS (SELECT website_session_id, arg_min(page, website_pageview_id) AS landing_page, COUNT(*) AS views FROM p GROUP BY 1),
o AS (SELECT website_session_id, COUNT(*) AS orders, SUM(price_usd) AS revenue
      FROM (SELECT DISTINCT order_id, website_session_id, price_usd FROM web_orders) GROUP BY 1)
SELECT channel, utm_campaign, landing_page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE views = 1) AS bounced_sessions,
       CAST(COALESCE(SUM(orders), 0) AS BIGINT) AS orders, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,2)) AS revenue_usd
FROM s LEFT JOIN v USING (website_session_id) LEFT JOIN o USING (website_session_id) GROUP BY 1, 2, 3
"""
