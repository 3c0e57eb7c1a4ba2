"""Traffic and conversion reports over sessions and their orders.

Every report here is a small aggregate over one row per session carrying its
order count (``operators.facts.session_orders``): sessions are deduplicated on
their id, orders on theirs, orders are counted per session with map-side
partial aggregation, and the two sides meet in a join that is already
co-partitioned on the session id.  Conversion is orders per session, so a
session with two orders counts twice and a rate can exceed 100 %.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.calendar import month_of, year_of, year_week
from clickscope.functions.ratios import money_rate_half_up, rate_half_up
from clickscope.functions.scopes import PAID_SEARCH, before, in_window, segment
from clickscope.operators.facts import SID, distinct_by_key, session_orders
from clickscope.streaming.jobs import channel

ATTRIBUTES = ["created_at", "utm_source", "utm_campaign", "utm_content", "device_type", "http_referer"]


def _pct(num: str | Column, den: str | Column) -> Column:
    return rate_half_up(num, den, 4, 100)


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _rate_report(facts: DataFrame, keys: list[Column | str], rate: str = "cvr_pct", percent: bool = True) -> DataFrame:
    g = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"), _sum0(F.col("orders")).alias("orders"))
    r = rate_half_up("orders", "sessions", 4, 100 if percent else 1)
    return g.withColumn(rate, r)


# ---------------------------------------------------------------- by creative

def conversion_by_ad_content(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and conversion % per ad creative, untracked (NULL) included, busiest first."""
    facts = session_orders(sessions, orders, ["utm_content"])
    return _rate_report(facts, ["utm_content"]).orderBy(F.desc("sessions"), F.asc_nulls_first("utm_content"))


CONVERSION_BY_AD_CONTENT_SQL = """
SELECT s.utm_content,
       COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST((2000000 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) + COUNT(DISTINCT s.website_session_id))
            // (2 * COUNT(DISTINCT s.website_session_id)) AS DOUBLE) / 10000 AS cvr_pct
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
GROUP BY s.utm_content
"""


# ------------------------------------------------------------ traffic sources

def traffic_sources(sessions: DataFrame, before_ts: str = "2012-04-12") -> DataFrame:
    """Sessions per (source, campaign, referrer) combination before a cutoff, busiest first."""
    keys = ["utm_source", "utm_campaign", "http_referer"]
    return (
        sessions.where(before("created_at", before_ts))
        .groupBy(*keys)
        .agg(F.count_distinct(SID).alias("sessions"))
        .orderBy(F.desc("sessions"), *keys)
    )


TRAFFIC_SOURCES_SQL = """
SELECT utm_source, utm_campaign, http_referer, COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-04-12 00:00:00'
GROUP BY utm_source, utm_campaign, http_referer
"""


def channel_catalog(sessions: DataFrame, before_ts: str = "2012-11-27") -> DataFrame:
    """Every distinct (source, campaign, referrer) combination seen before a cutoff; NULL equals NULL."""
    return sessions.where(before("created_at", before_ts)).select("utm_source", "utm_campaign", "http_referer").distinct()


CHANNEL_CATALOG_SQL = """
SELECT DISTINCT utm_source, utm_campaign, http_referer
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'
"""


# -------------------------------------------------------------- one segment

def segment_conversion(
    sessions: DataFrame, orders: DataFrame, seg: Mapping[str, str] = PAID_SEARCH, before_ts: str = "2012-04-14"
) -> DataFrame:
    """One labelled row of sessions, orders and conversion % for a segment, even when it is empty."""
    facts = session_orders(sessions, orders, (), segment(seg) & before("created_at", before_ts))
    g = facts.agg(F.count(F.lit(1)).alias("sessions"), _sum0(F.col("orders")).alias("orders"))
    return g.select(
        F.lit(seg.get("utm_source")).cast("string").alias("utm_source"),
        F.lit(seg.get("utm_campaign")).cast("string").alias("utm_campaign"),
        "sessions",
        "orders",
        _pct("orders", "sessions").alias("cvr_pct"),
    )


SEGMENT_CONVERSION_SQL = """
WITH g AS (
  SELECT COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
  FROM website_sessions s
  LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-04-14 00:00:00'
    AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand')
SELECT 'gsearch' AS utm_source, 'nonbrand' AS utm_campaign, sessions, orders,
       CAST((2000000 * CAST(orders AS HUGEINT) + sessions) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 10000 AS cvr_pct
FROM g
"""


def conversion_by_device(
    sessions: DataFrame, orders: DataFrame, seg: Mapping[str, str] = PAID_SEARCH, before_ts: str = "2012-05-11"
) -> DataFrame:
    """Segment sessions, orders and conversion % per device type before a cutoff."""
    facts = session_orders(sessions, orders, ["device_type"], segment(seg) & before("created_at", before_ts))
    return _rate_report(facts, ["device_type"])


CONVERSION_BY_DEVICE_SQL = """
SELECT s.device_type,
       COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST((2000000 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) + COUNT(DISTINCT s.website_session_id))
            // (2 * COUNT(DISTINCT s.website_session_id)) AS DOUBLE) / 10000 AS cvr_pct
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-05-11 00:00:00'
  AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
GROUP BY s.device_type
"""


# ------------------------------------------------------------------- weekly

def weekly_sessions(sessions: DataFrame, seg: Mapping[str, str] = PAID_SEARCH, before_ts: str = "2012-05-10") -> DataFrame:
    """Segment sessions per Sunday-start week; ``week_start_date`` is the week's first date with data."""
    s = sessions.where(segment(seg) & before("created_at", before_ts))
    return (
        s.groupBy(year_week("created_at").alias("year_week"))
        .agg(F.min(F.to_date("created_at")).alias("week_start_date"), F.count_distinct(SID).alias("sessions"))
        .orderBy("year_week")
    )


_YEARWEEK_DUCK = """(year(CAST(s.created_at AS DATE) - CAST(dayofweek(s.created_at) AS INTEGER)) * 100
     + (dayofyear(CAST(s.created_at AS DATE) - CAST(dayofweek(s.created_at) AS INTEGER)) + 6) // 7)"""

WEEKLY_SESSIONS_SQL = f"""
SELECT CAST({_YEARWEEK_DUCK} AS BIGINT) AS year_week,
       MIN(CAST(s.created_at AS DATE)) AS week_start_date,
       COUNT(DISTINCT s.website_session_id) AS sessions
FROM website_sessions s
WHERE s.created_at < TIMESTAMP '2012-05-10 00:00:00'
  AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
GROUP BY 1
"""


def weekly_sessions_by_device(
    sessions: DataFrame,
    seg: Mapping[str, str] = PAID_SEARCH,
    after_ts: str = "2012-04-15",
    before_ts: str = "2012-06-09",
) -> DataFrame:
    """Segment sessions per week in a strict window, one column per device type."""
    s = distinct_by_key(sessions, SID, ["created_at", "device_type"], segment(seg) & in_window("created_at", after_ts, before_ts))
    return (
        s.groupBy(year_week("created_at").alias("year_week"))
        .agg(
            F.min(F.to_date("created_at")).alias("week_start_date"),
            F.count_if(F.col("device_type") == "desktop").alias("desktop_sessions"),
            F.count_if(F.col("device_type") == "mobile").alias("mobile_sessions"),
        )
        .orderBy("year_week")
    )


WEEKLY_SESSIONS_BY_DEVICE_SQL = f"""
SELECT CAST({_YEARWEEK_DUCK} AS BIGINT) AS year_week,
       MIN(CAST(s.created_at AS DATE)) AS week_start_date,
       COUNT(DISTINCT CASE WHEN s.device_type = 'desktop' THEN s.website_session_id END) AS desktop_sessions,
       COUNT(DISTINCT CASE WHEN s.device_type = 'mobile' THEN s.website_session_id END) AS mobile_sessions
FROM website_sessions s
WHERE s.created_at > TIMESTAMP '2012-04-15 00:00:00' AND s.created_at < TIMESTAMP '2012-06-09 00:00:00'
  AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
GROUP BY 1
"""


def weekly_conversion_by_source(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and conversion % per Sunday-start week and traffic source, whole input."""
    facts = session_orders(sessions, orders, ["created_at", "utm_source"])
    return _rate_report(facts, [year_week("created_at").alias("year_week"), "utm_source"]).orderBy("year_week", "utm_source")


WEEKLY_CONVERSION_BY_SOURCE_SQL = f"""
SELECT CAST({_YEARWEEK_DUCK} AS BIGINT) AS year_week, s.utm_source,
       COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST((2000000 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) + COUNT(DISTINCT s.website_session_id))
            // (2 * COUNT(DISTINCT s.website_session_id)) AS DOUBLE) / 10000 AS cvr_pct
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2
"""


# ------------------------------------------------------------------ monthly

def _months(facts: DataFrame) -> list[Column]:
    return [year_of("created_at").alias("yr"), month_of("created_at").alias("mon")]


def monthly_source_conversion(
    sessions: DataFrame, orders: DataFrame, source: str = "gsearch", before_ts: str = "2012-11-27"
) -> DataFrame:
    """Monthly sessions, orders and conversion (a fraction) of one traffic source."""
    facts = session_orders(sessions, orders, ["created_at"], (F.col("utm_source") == source) & before("created_at", before_ts))
    return _rate_report(facts, _months(facts), "conv_rate", percent=False).orderBy("yr", "mon")


_MONTHLY_JOIN = """
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'"""

MONTHLY_SOURCE_CONVERSION_SQL = f"""
SELECT CAST(year(s.created_at) AS BIGINT) AS yr, CAST(month(s.created_at) AS BIGINT) AS mon,
       COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST((20000 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) + COUNT(DISTINCT s.website_session_id))
            // (2 * COUNT(DISTINCT s.website_session_id)) AS DOUBLE) / 10000 AS conv_rate
{_MONTHLY_JOIN}
  AND s.utm_source = 'gsearch'
GROUP BY 1, 2
"""


def monthly_conversion(sessions: DataFrame, orders: DataFrame, before_ts: str = "2012-11-27") -> DataFrame:
    """Monthly sessions, orders and conversion % of the whole site before a cutoff."""
    facts = session_orders(sessions, orders, ["created_at"], before("created_at", before_ts))
    return _rate_report(facts, _months(facts)).orderBy("yr", "mon")


MONTHLY_CONVERSION_SQL = f"""
SELECT CAST(year(s.created_at) AS BIGINT) AS yr, CAST(month(s.created_at) AS BIGINT) AS mon,
       COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST((2000000 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) + COUNT(DISTINCT s.website_session_id))
            // (2 * COUNT(DISTINCT s.website_session_id)) AS DOUBLE) / 10000 AS cvr_pct
{_MONTHLY_JOIN}
GROUP BY 1, 2
"""


def _split(facts: DataFrame, column: str, values: list[str]) -> list[Column]:
    aggs = []
    for v in values:
        hit = F.col(column) == F.lit(v)
        aggs.append(F.count_if(hit).alias(f"{v}_sessions"))
        aggs.append(_sum0(F.when(hit, F.col("orders"))).alias(f"{v}_orders"))
    return aggs


def monthly_split(
    sessions: DataFrame, orders: DataFrame, where: Column, column: str, values: list[str], before_ts: str = "2012-11-27"
) -> DataFrame:
    """Monthly sessions and orders of a scope, one pair of columns per listed value of ``column``.

    Sessions whose value is unlisted or NULL count in no column but still
    create their month's row.
    """
    facts = session_orders(sessions, orders, ["created_at", column], where & before("created_at", before_ts))
    return facts.groupBy(*_months(facts)).agg(*_split(facts, column, values)).orderBy("yr", "mon")


def monthly_by_campaign(sessions: DataFrame, orders: DataFrame, source: str = "gsearch", before_ts: str = "2012-11-27") -> DataFrame:
    """Monthly sessions and orders of one source, split into nonbrand and brand campaigns."""
    return monthly_split(sessions, orders, F.col("utm_source") == source, "utm_campaign", ["nonbrand", "brand"], before_ts)


MONTHLY_BY_CAMPAIGN_SQL = f"""
SELECT CAST(year(s.created_at) AS BIGINT) AS yr, CAST(month(s.created_at) AS BIGINT) AS mon,
       COUNT(DISTINCT CASE WHEN s.utm_campaign = 'nonbrand' THEN s.website_session_id END) AS nonbrand_sessions,
       COUNT(DISTINCT CASE WHEN s.utm_campaign = 'nonbrand' THEN o.order_id END) AS nonbrand_orders,
       COUNT(DISTINCT CASE WHEN s.utm_campaign = 'brand' THEN s.website_session_id END) AS brand_sessions,
       COUNT(DISTINCT CASE WHEN s.utm_campaign = 'brand' THEN o.order_id END) AS brand_orders
{_MONTHLY_JOIN}
  AND s.utm_source = 'gsearch'
GROUP BY 1, 2
"""


def monthly_by_device(
    sessions: DataFrame, orders: DataFrame, seg: Mapping[str, str] = PAID_SEARCH, before_ts: str = "2012-11-27"
) -> DataFrame:
    """Monthly segment sessions and orders, split into mobile and desktop."""
    return monthly_split(sessions, orders, segment(seg), "device_type", ["mobile", "desktop"], before_ts)


MONTHLY_BY_DEVICE_SQL = f"""
SELECT CAST(year(s.created_at) AS BIGINT) AS yr, CAST(month(s.created_at) AS BIGINT) AS mon,
       COUNT(DISTINCT CASE WHEN s.device_type = 'mobile' THEN s.website_session_id END) AS mobile_sessions,
       COUNT(DISTINCT CASE WHEN s.device_type = 'mobile' THEN o.order_id END) AS mobile_orders,
       COUNT(DISTINCT CASE WHEN s.device_type = 'desktop' THEN s.website_session_id END) AS desktop_sessions,
       COUNT(DISTINCT CASE WHEN s.device_type = 'desktop' THEN o.order_id END) AS desktop_orders
{_MONTHLY_JOIN}
  AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
GROUP BY 1, 2
"""


def organic(src: str = "utm_source", ref: str = "http_referer") -> Column:
    """Untracked visit with a referrer: organic search."""
    return F.col(src).isNull() & F.col(ref).isNotNull()


def direct(src: str = "utm_source", ref: str = "http_referer") -> Column:
    """Untracked visit without a referrer: typed in directly."""
    return F.col(src).isNull() & F.col(ref).isNull()


def monthly_channel_mix(sessions: DataFrame, paid: tuple[str, str] = ("gsearch", "bsearch"), before_ts: str = "2012-11-27") -> DataFrame:
    """Monthly sessions of two paid sources, organic search and direct traffic."""
    s = distinct_by_key(sessions, SID, ["created_at", "utm_source", "http_referer"], before("created_at", before_ts))
    a, b = paid
    return (
        s.groupBy(*_months(s))
        .agg(
            F.count_if(F.col("utm_source") == a).alias(f"{a}_paid_sessions"),
            F.count_if(F.col("utm_source") == b).alias(f"{b}_paid_sessions"),
            F.count_if(organic()).alias("organic_search_sessions"),
            F.count_if(direct()).alias("direct_type_in_sessions"),
        )
        .orderBy("yr", "mon")
    )


MONTHLY_CHANNEL_MIX_SQL = """
SELECT CAST(year(created_at) AS BIGINT) AS yr, CAST(month(created_at) AS BIGINT) AS mon,
       COUNT(DISTINCT CASE WHEN utm_source = 'gsearch' THEN website_session_id END) AS gsearch_paid_sessions,
       COUNT(DISTINCT CASE WHEN utm_source = 'bsearch' THEN website_session_id END) AS bsearch_paid_sessions,
       COUNT(DISTINCT CASE WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN website_session_id END)
         AS organic_search_sessions,
       COUNT(DISTINCT CASE WHEN utm_source IS NULL AND http_referer IS NULL THEN website_session_id END)
         AS direct_type_in_sessions
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'
GROUP BY 1, 2
"""


# ------------------------------------------------------ whole-input breakdowns

def conversion_by_channel_device(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders, revenue and conversion % per (source, campaign, device), whole input."""
    keys = ["utm_source", "utm_campaign", "device_type"]
    facts = session_orders(sessions, orders, keys)
    g = facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        _sum0(F.col("orders")).alias("orders"),
        F.sum("revenue_usd").cast("decimal(38,2)").alias("revenue_usd"),
    )
    return g.withColumn("cvr_pct", _pct("orders", "sessions"))


CONVERSION_BY_CHANNEL_DEVICE_SQL = """
WITH o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM web_orders),
s AS (SELECT DISTINCT website_session_id, utm_source, utm_campaign, device_type FROM website_sessions),
per AS (
  SELECT s.utm_source, s.utm_campaign, s.device_type, s.website_session_id,
         COUNT(o.order_id) AS orders, COALESCE(SUM(o.price_usd), 0) AS revenue
  FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
  GROUP BY ALL)
SELECT utm_source, utm_campaign, device_type, COUNT(*) AS sessions, CAST(SUM(orders) AS BIGINT) AS orders,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue_usd,
       CAST((2000000 * CAST(SUM(orders) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000 AS cvr_pct
FROM per GROUP BY ALL
"""


def repeat_visitor_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Conversion %, revenue and revenue per session of new (0) versus returning (1) visitors."""
    facts = session_orders(sessions, orders, ["is_repeat_session"])
    g = facts.groupBy("is_repeat_session").agg(
        F.count(F.lit(1)).alias("sessions"),
        _sum0(F.col("orders")).alias("orders"),
        F.sum("revenue_usd").cast("decimal(38,2)").alias("revenue_usd"),
    )
    return g.select(
        "is_repeat_session",
        "sessions",
        "orders",
        "revenue_usd",
        _pct("orders", "sessions").alias("cvr_pct"),
        money_rate_half_up("revenue_usd", "sessions").alias("revenue_per_session"),
    ).orderBy("is_repeat_session")


REPEAT_VISITOR_CONVERSION_SQL = """
WITH o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM web_orders),
s AS (SELECT DISTINCT website_session_id, is_repeat_session FROM website_sessions),
per AS (
  SELECT s.is_repeat_session, s.website_session_id,
         COUNT(o.order_id) AS orders, COALESCE(SUM(o.price_usd), 0) AS revenue
  FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
  GROUP BY ALL)
SELECT is_repeat_session, COUNT(*) AS sessions, CAST(SUM(orders) AS BIGINT) AS orders,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue_usd,
       CAST((2000000 * CAST(SUM(orders) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000 AS cvr_pct,
       CAST((20000 * CAST(SUM(revenue) * 100 AS HUGEINT) + 100 * COUNT(*)) // (200 * COUNT(*)) AS DOUBLE) / 10000
         AS revenue_per_session
FROM per GROUP BY ALL
"""


def visitor_order_history(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per visitor: sessions, orders, revenue, and first and last order times.

    Orders reach a visitor through their session; an order's own ``user_id``
    is not used, and orders of unknown sessions are ignored.
    """
    facts = session_orders(sessions, orders, ["user_id"], with_times=True)
    return facts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        _sum0(F.col("orders")).alias("orders"),
        F.sum("revenue_usd").cast("decimal(38,2)").alias("revenue_usd"),
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
    )


VISITOR_ORDER_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT order_id, website_session_id, price_usd, created_at FROM web_orders),
s AS (SELECT DISTINCT website_session_id, user_id FROM website_sessions)
SELECT s.user_id, COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
       CAST(COALESCE(SUM(o.price_usd), 0) AS DECIMAL(38,2)) AS revenue_usd,
       MIN(o.created_at) AS first_order_at, MAX(o.created_at) AS last_order_at
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY s.user_id
"""


# ------------------------------------------------------------- board report

def monthly_board_report(sessions: DataFrame, orders: DataFrame, before_ts: str = "2012-11-27") -> DataFrame:
    """The monthly board summary: site totals, gsearch campaign and device splits, channel mix.

    One pass over the per-session facts computes every column, where separate
    reports would each rescan and reshuffle the same sessions.
    """
    facts = session_orders(sessions, orders, ATTRIBUTES, before("created_at", before_ts))
    src, camp, dev = F.col("utm_source"), F.col("utm_campaign"), F.col("device_type")
    gs = src == "gsearch"
    groups = {
        "gsearch": gs,
        "gsearch_nonbrand": gs & (camp == "nonbrand"),
        "gsearch_brand": gs & (camp == "brand"),
        "paid_mobile": gs & (camp == "nonbrand") & (dev == "mobile"),
        "paid_desktop": gs & (camp == "nonbrand") & (dev == "desktop"),
    }
    aggs = [F.count(F.lit(1)).alias("sessions"), _sum0(F.col("orders")).alias("orders")]
    for name, cond in groups.items():
        aggs += [F.count_if(cond).alias(f"{name}_sessions"), _sum0(F.when(cond, F.col("orders"))).alias(f"{name}_orders")]
    aggs += [
        F.count_if(src == "bsearch").alias("bsearch_sessions"),
        F.count_if(organic()).alias("organic_sessions"),
        F.count_if(direct()).alias("direct_sessions"),
    ]
    g = facts.groupBy(*_months(facts)).agg(*aggs)
    cols = ["yr", "mon", "sessions", "orders", _pct("orders", "sessions").alias("cvr_pct")]
    cols += [f"{n}_{k}" for n in groups for k in ("sessions", "orders")]
    cols += ["bsearch_sessions", "organic_sessions", "direct_sessions"]
    return g.select(*cols).orderBy("yr", "mon")


def _board_sql() -> str:
    def pair(name: str, cond: str) -> str:
        return (
            f"COUNT(DISTINCT CASE WHEN {cond} THEN s.website_session_id END) AS {name}_sessions,\n"
            f"       COUNT(DISTINCT CASE WHEN {cond} THEN o.order_id END) AS {name}_orders"
        )

    gs = "s.utm_source = 'gsearch'"
    nb = f"{gs} AND s.utm_campaign = 'nonbrand'"
    return f"""
SELECT CAST(year(s.created_at) AS BIGINT) AS yr, CAST(month(s.created_at) AS BIGINT) AS mon,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
       CAST((2000000 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) + COUNT(DISTINCT s.website_session_id))
            // (2 * COUNT(DISTINCT s.website_session_id)) AS DOUBLE) / 10000 AS cvr_pct,
       {pair("gsearch", gs)},
       {pair("gsearch_nonbrand", nb)},
       {pair("gsearch_brand", gs + " AND s.utm_campaign = 'brand'")},
       {pair("paid_mobile", nb + " AND s.device_type = 'mobile'")},
       {pair("paid_desktop", nb + " AND s.device_type = 'desktop'")},
       COUNT(DISTINCT CASE WHEN s.utm_source = 'bsearch' THEN s.website_session_id END) AS bsearch_sessions,
       COUNT(DISTINCT CASE WHEN s.utm_source IS NULL AND s.http_referer IS NOT NULL THEN s.website_session_id END)
         AS organic_sessions,
       COUNT(DISTINCT CASE WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN s.website_session_id END)
         AS direct_sessions
{_MONTHLY_JOIN}
GROUP BY 1, 2
"""


MONTHLY_BOARD_REPORT_SQL = _board_sql()


def session_order_facts(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per distinct session with its traffic attributes, order count and revenue."""
    return session_orders(sessions, orders, ATTRIBUTES)


SESSION_ORDER_FACTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM web_orders),
s AS (SELECT DISTINCT website_session_id, created_at, utm_source, utm_campaign, utm_content, device_type, http_referer
      FROM website_sessions)
SELECT s.website_session_id, s.created_at, s.utm_source, s.utm_campaign, s.utm_content, s.device_type, s.http_referer,
       COUNT(o.order_id) AS orders, CAST(COALESCE(SUM(o.price_usd), 0) AS DECIMAL(38,2)) AS revenue_usd
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY ALL
"""


def hourly_weekday_sessions(sessions: DataFrame, after_ts: str = "2012-09-15", before_ts: str = "2012-11-15") -> DataFrame:
    """Average sessions per weekday and hour of day in a window, for planning support staffing.

    ``weekday`` is 1 for Sunday through 7 for Saturday.  ``days`` is how many
    calendar days of that weekday the strict window touches, and the average
    divides by all of them, so a day without sessions in an hour counts as 0.
    Every (weekday, hour) cell of a weekday the window touches is returned.

    Sessions are counted per cell with a partial aggregation, so at most 168
    rows leave each task.  The calendar is generated from the two bounds, not
    from the data.
    """
    s = distinct_by_key(sessions, SID, ["created_at"], in_window("created_at", after_ts, before_ts))
    counts = s.groupBy(
        F.dayofweek("created_at").alias("weekday"), F.hour("created_at").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("sessions"))
    first_day = F.to_date(F.lit(after_ts).cast("timestamp_ntz"))
    last_day = F.to_date(F.lit(before_ts).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND"))
    days = (
        sessions.sparkSession.range(1)
        .select(F.explode(F.sequence(first_day, last_day)).alias("day"))
        .groupBy(F.dayofweek("day").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("days"))
    )
    grid = days.select("weekday", "days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    return (
        grid.join(counts, ["weekday", "hour_of_day"], "left")
        .select(
            "weekday",
            "hour_of_day",
            "days",
            F.coalesce("sessions", F.lit(0).cast("bigint")).alias("sessions"),
            (F.coalesce("sessions", F.lit(0).cast("bigint")) / F.col("days")).alias("avg_sessions"),
        )
        .orderBy("weekday", "hour_of_day")
    )


HOURLY_WEEKDAY_SESSIONS_SQL = """
WITH s AS (
  SELECT DISTINCT website_session_id, created_at FROM website_sessions
  WHERE created_at > TIMESTAMP '2012-09-15 00:00:00' AND created_at < TIMESTAMP '2012-11-15 00:00:00'
), cnt AS (
  SELECT dayofweek(created_at) + 1 AS weekday, hour(created_at) AS hour_of_day, COUNT(*) AS sessions
  FROM s GROUP BY ALL
), cal AS (
  SELECT dayofweek(d) + 1 AS weekday, COUNT(*) AS days
  FROM (SELECT unnest(generate_series(DATE '2012-09-15', DATE '2012-11-14', INTERVAL 1 DAY)) AS d)
  GROUP BY ALL
), hrs AS (SELECT unnest(range(24)) AS hour_of_day)
SELECT cal.weekday, hrs.hour_of_day, cal.days, COALESCE(cnt.sessions, 0) AS sessions,
       COALESCE(cnt.sessions, 0) / cal.days AS avg_sessions
FROM cal CROSS JOIN hrs
LEFT JOIN cnt ON cnt.weekday = cal.weekday AND cnt.hour_of_day = hrs.hour_of_day
"""


def days_to_repeat_session(sessions: DataFrame, before_ts: str = "2012-11-27") -> DataFrame:
    """How long visitors take to come back: calendar days from a visitor's first session to their second.

    A visitor's sessions before the cutoff are ordered by time, then session
    id.  Only visitors with at least two sessions count.  One row:
    ``repeat_visitors`` and the average, minimum and maximum day gap.

    Only a visitor's first two sessions matter.  Spark applies that limit
    before the shuffle too, so a visitor with very many sessions sends two
    rows from each task.
    """
    s = distinct_by_key(sessions, SID, ["user_id", "created_at"], before("created_at", before_ts) & F.col("user_id").isNotNull())
    visit = F.row_number().over(Window.partitionBy("user_id").orderBy("created_at", SID))
    first_two = s.withColumn("visit", visit).where("visit <= 2").groupBy("user_id").agg(
        F.datediff(F.to_date(F.max("created_at")), F.to_date(F.min("created_at"))).alias("d"), F.max("visit").alias("visits")
    )
    return first_two.where("visits = 2").agg(
        F.count(F.lit(1)).alias("repeat_visitors"),
        F.avg("d").alias("avg_days_first_to_second"),
        F.min("d").alias("min_days_first_to_second"),
        F.max("d").alias("max_days_first_to_second"),
    )


DAYS_TO_REPEAT_SESSION_SQL = """
WITH s AS (
  SELECT DISTINCT website_session_id, user_id, created_at FROM website_sessions
  WHERE created_at < TIMESTAMP '2012-11-27 00:00:00' AND user_id IS NOT NULL
), r AS (
  SELECT user_id, created_at,
         row_number() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) AS n
  FROM s
), v AS (
  SELECT user_id,
         date_diff('day', CAST(MIN(created_at) FILTER (WHERE n = 1) AS DATE),
                          CAST(MIN(created_at) FILTER (WHERE n = 2) AS DATE)) AS d
  FROM r WHERE n <= 2 GROUP BY user_id HAVING COUNT(*) = 2
)
SELECT COUNT(*) AS repeat_visitors, AVG(d) AS avg_days_first_to_second,
       MIN(d) AS min_days_first_to_second, MAX(d) AS max_days_first_to_second
FROM v
"""


def repeat_visit_channels(sessions: DataFrame, before_ts: str = "2012-11-27") -> DataFrame:
    """Sessions per channel before a cutoff, split into first visits and repeat visits.

    Shows which channels bring visitors back: a channel whose sessions are
    mostly repeats is one visitors use to return, not to discover the shop.
    The channel is ``paid_<source>``, ``organic`` or ``direct`` (see
    ``streaming.jobs.channel``); ``is_repeat_session`` is the shop's own flag.
    """
    s = distinct_by_key(sessions, SID, ["utm_source", "http_referer", "is_repeat_session"], before("created_at", before_ts))
    return (
        s.groupBy(channel().alias("channel"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("is_repeat_session") == 0).alias("new_sessions"),
            F.count_if(F.col("is_repeat_session") == 1).alias("repeat_sessions"),
        )
        .orderBy(F.desc("sessions"), "channel")
    )


REPEAT_VISIT_CHANNELS_SQL = """
WITH s AS (
  SELECT DISTINCT website_session_id, utm_source, http_referer, is_repeat_session FROM website_sessions
  WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'
)
SELECT CASE WHEN utm_source IS NOT NULL THEN 'paid_' || utm_source
            WHEN http_referer IS NOT NULL THEN 'organic' ELSE 'direct' END AS channel,
       COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE is_repeat_session = 0) AS new_sessions,
       COUNT(*) FILTER (WHERE is_repeat_session = 1) AS repeat_sessions
FROM s GROUP BY ALL
"""
