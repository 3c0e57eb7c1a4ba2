"""Page reports: top pages, landing pages, bounces, exits and per-session page facts.

A session's landing page is the url of its lowest pageview id (within a scope,
when one is given); a bounce is a session with exactly one distinct view.
Both come out of one partial aggregation per session (``session_views``), so
the pageview table is never joined or windowed on the skewed session key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.calendar import year_week
from clickscope.functions.ratios import rate_half_up
from clickscope.functions.scopes import PAID_SEARCH, before, in_window, segment
from clickscope.operators.facts import PVID, SID, URL, distinct_by_key, session_views

# The checkout path, in order: report column name and page url.
FUNNEL_STEPS: list[tuple[str, str]] = [
    ("products", "/products"),
    ("mrfuzzy", "/the-original-mr-fuzzy"),
    ("cart", "/cart"),
    ("shipping", "/shipping"),
    ("billing", "/billing"),
    ("thankyou", "/thank-you-for-your-order"),
]


def top_pages(pageviews: DataFrame, before_ts: str = "2012-06-09") -> DataFrame:
    """Distinct views per url before a cutoff, most viewed first (ties by url)."""
    return (
        pageviews.where(before("created_at", before_ts))
        .groupBy(URL)
        .agg(F.count_distinct(PVID).alias("pageviews"))
        .orderBy(F.desc("pageviews"), F.asc(URL))
    )


TOP_PAGES_SQL = """
SELECT pageview_url, COUNT(DISTINCT website_pageview_id) AS pageviews
FROM website_pageviews
WHERE created_at < TIMESTAMP '2012-06-09 00:00:00'
GROUP BY pageview_url
ORDER BY pageviews DESC, pageview_url
"""


def first_pageview_per_session(pageviews: DataFrame, before_ts: str = "2012-06-12") -> DataFrame:
    """Lowest pageview id of each session among its views before a cutoff."""
    return pageviews.where(before("created_at", before_ts)).groupBy(SID).agg(F.min(PVID).alias("min_pageview_id"))


FIRST_PAGEVIEW_PER_SESSION_SQL = """
SELECT website_session_id, MIN(website_pageview_id) AS min_pageview_id
FROM website_pageviews
WHERE created_at < TIMESTAMP '2012-06-12 00:00:00'
GROUP BY website_session_id
"""


def page_session_reach(pageviews: DataFrame, before_ts: str = "2012-06-12") -> DataFrame:
    """Per url (any time), how many sessions with a view before the cutoff ever saw it.

    This is what a join of pages to first views on the *session* id counts:
    every page an early session saw, not only where it landed.  Urls seen only
    by later sessions report 0.
    """
    early = (
        pageviews.select(SID, "created_at")
        .groupBy(SID)
        .agg(F.max(before("created_at", before_ts)).alias("early"))
    )
    pairs = pageviews.select(URL, SID).distinct()
    return (
        pairs.join(early, SID, "left")
        .groupBy(URL)
        .agg(F.count_if(F.col("early")).alias("sessions"))
        .orderBy(F.desc("sessions"), URL)
    )


PAGE_SESSION_REACH_SQL = """
WITH early AS (
  SELECT website_session_id, MIN(website_pageview_id) AS first_pv
  FROM website_pageviews WHERE created_at < TIMESTAMP '2012-06-12 00:00:00'
  GROUP BY website_session_id)
SELECT p.pageview_url, COUNT(DISTINCT e.first_pv) AS sessions
FROM website_pageviews p LEFT JOIN early e ON p.website_session_id = e.website_session_id
GROUP BY p.pageview_url
"""


def top_entry_pages(pageviews: DataFrame, before_ts: str = "2012-06-12") -> DataFrame:
    """Sessions per landing page, the landing page being each session's first view before a cutoff."""
    firsts = session_views(pageviews, where=before("created_at", before_ts), count_views=False)
    return firsts.groupBy("landing_page").agg(F.count(F.lit(1)).alias("sessions")).orderBy(F.desc("sessions"), "landing_page")


TOP_ENTRY_PAGES_SQL = """
WITH f AS (
  SELECT website_session_id, MIN(website_pageview_id) AS first_pv
  FROM website_pageviews WHERE created_at < TIMESTAMP '2012-06-12 00:00:00'
  GROUP BY website_session_id)
SELECT p.pageview_url AS landing_page, COUNT(DISTINCT f.website_session_id) AS sessions
FROM f JOIN (SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews) p
  ON p.website_pageview_id = f.first_pv
GROUP BY 1
"""


def landing_bounce_rate(pageviews: DataFrame, pages: Sequence[str] = ("/home",), before_ts: str = "2012-06-14") -> DataFrame:
    """One row: sessions landing on the listed pages before a cutoff, how many bounced, and the rate %.

    The landing page comes from views before the cutoff; a bounce counts every
    view of the session, later ones included.
    """
    v = session_views(pageviews, scope=before("created_at", before_ts), count_views=False, find_single=True).where(F.col("landing_page").isin(list(pages)))
    g = v.agg(F.count(F.lit(1)).alias("sessions"), F.count_if("single_view").alias("bounced_sessions"))
    return g.withColumn("bounce_rate_pct", rate_half_up("bounced_sessions", "sessions", 4, 100))


LANDING_BOUNCE_RATE_SQL = """
WITH f AS (
  SELECT website_session_id, MIN(website_pageview_id) AS first_pv
  FROM website_pageviews WHERE created_at < TIMESTAMP '2012-06-14 00:00:00'
  GROUP BY website_session_id),
landed AS (
  SELECT DISTINCT f.website_session_id FROM f
  JOIN website_pageviews p ON p.website_pageview_id = f.first_pv
  WHERE p.pageview_url IN ('/home')),
views AS (
  SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS n FROM website_pageviews GROUP BY 1),
g AS (
  SELECT COUNT(*) AS sessions, COUNT(*) FILTER (WHERE v.n = 1) AS bounced_sessions
  FROM landed l JOIN views v ON v.website_session_id = l.website_session_id)
SELECT sessions, bounced_sessions,
       CAST((2000000 * CAST(bounced_sessions AS HUGEINT) + sessions) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 10000
         AS bounce_rate_pct
FROM g
"""


def variant_launch(pageviews: DataFrame, urls: Sequence[str] = ("/lander-1", "/billing-2")) -> DataFrame:
    """When each listed page first appeared: earliest view time and lowest view id, found independently."""
    return (
        pageviews.where(F.col(URL).isin(list(urls)))
        .groupBy(URL)
        .agg(F.min("created_at").alias("first_created_at"), F.min(PVID).alias("first_pageview_id"))
    )


VARIANT_LAUNCH_SQL = """
SELECT pageview_url, MIN(created_at) AS first_created_at, MIN(website_pageview_id) AS first_pageview_id
FROM website_pageviews
WHERE pageview_url IN ('/lander-1', '/billing-2')
GROUP BY pageview_url
"""


def session_summary(
    sessions: DataFrame,
    pageviews: DataFrame,
    seg: Mapping[str, str] = PAID_SEARCH,
    after_ts: str = "2012-06-01",
    before_ts: str = "2012-08-31",
    count_views: bool = True,
) -> DataFrame:
    """Per segment session with a view in the window: first in-window view, its url and time, in-window views.

    With ``count_views=False``, ``single_view`` tells whether there is just one such view, which takes no
    distinct count, and stands in place of ``pageview_count``.
    """
    v = session_views(pageviews, where=in_window("created_at", after_ts, before_ts), count_views=count_views, find_single=not count_views)
    seg_ids = distinct_by_key(sessions, SID, (), segment(seg))
    return v.join(seg_ids, SID, "left_semi").select(
        SID, "min_pageview_id", "pageview_count" if count_views else "single_view", "landing_page", F.col("landing_at").alias("session_created_at")
    )


_SUMMARY_CTE = """
WITH seg AS (
  SELECT DISTINCT website_session_id FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'),
w AS (
  SELECT DISTINCT p.website_pageview_id, p.website_session_id, p.created_at, p.pageview_url
  FROM website_pageviews p JOIN seg ON seg.website_session_id = p.website_session_id
  WHERE p.created_at > TIMESTAMP '2012-06-01 00:00:00' AND p.created_at < TIMESTAMP '2012-08-31 00:00:00'),
m AS (
  SELECT website_session_id, MIN(website_pageview_id) AS min_pageview_id, COUNT(*) AS pageview_count
  FROM w GROUP BY 1),
summary AS (
  SELECT m.website_session_id, m.min_pageview_id, m.pageview_count,
         w.pageview_url AS landing_page, w.created_at AS session_created_at
  FROM m JOIN w ON w.website_pageview_id = m.min_pageview_id)
"""

SESSION_SUMMARY_SQL = _SUMMARY_CTE + "SELECT * FROM summary\n"


def weekly_landing_trend(summary: DataFrame, control: str = "/home", variant: str = "/lander-1") -> DataFrame:
    """Weekly bounce rate % over all landings, with volumes landing on the control and variant pages.

    ``summary`` is the output of ``session_summary``, of either form; bounces count in-window views only.
    """
    bounced = F.col("single_view") if "single_view" in summary.columns else F.col("pageview_count") == 1
    return (
        summary.groupBy(year_week("session_created_at").alias("year_week"))
        .agg(
            F.min(F.to_date("session_created_at")).alias("week_start_date"),
            F.count(F.lit(1)).alias("n"),
            F.count_if(bounced).alias("b"),
            F.count_if(F.col("landing_page") == control).alias("home_sessions"),
            F.count_if(F.col("landing_page") == variant).alias("lander_sessions"),
        )
        .select(
            "year_week",
            "week_start_date",
            rate_half_up("b", "n", 4, 100).alias("bounce_rate_pct"),
            "home_sessions",
            "lander_sessions",
        )
        .orderBy("year_week")
    )


WEEKLY_LANDING_TREND_SQL = _SUMMARY_CTE + """
SELECT CAST(year(CAST(session_created_at AS DATE) - CAST(dayofweek(session_created_at) AS INTEGER)) * 100
       + (dayofyear(CAST(session_created_at AS DATE) - CAST(dayofweek(session_created_at) AS INTEGER)) + 6) // 7
       AS BIGINT) AS year_week,
       MIN(CAST(session_created_at AS DATE)) AS week_start_date,
       CAST((2000000 * CAST(COUNT(*) FILTER (WHERE pageview_count = 1) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*))
            AS DOUBLE) / 10000 AS bounce_rate_pct,
       COUNT(*) FILTER (WHERE landing_page = '/home') AS home_sessions,
       COUNT(*) FILTER (WHERE landing_page = '/lander-1') AS lander_sessions
FROM summary GROUP BY 1
"""


def session_page_facts(pageviews: DataFrame) -> DataFrame:
    """Per session in the pageview log: first view id, its url and time, distinct views, last view time."""
    return session_views(pageviews).select(
        SID, "min_pageview_id", "landing_page", "landing_at", "pageview_count", "last_view_at"
    )


SESSION_PAGE_FACTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM website_pageviews),
m AS (SELECT website_session_id, MIN(website_pageview_id) AS min_pageview_id, COUNT(*) AS pageview_count,
             MAX(created_at) AS last_view_at FROM p GROUP BY 1)
SELECT m.website_session_id, m.min_pageview_id, p.pageview_url AS landing_page, p.created_at AS landing_at,
       m.pageview_count, m.last_view_at
FROM m JOIN p ON p.website_pageview_id = m.min_pageview_id
"""


def page_exit_counts(pageviews: DataFrame) -> DataFrame:
    """Views, exits (sessions whose highest view id is on the url) and exit rate % per url."""
    views = pageviews.groupBy(URL).agg(F.count_distinct(PVID).alias("views"))
    exits = (
        pageviews.groupBy(SID)
        .agg(F.max_by(URL, PVID).alias(URL))
        .groupBy(URL)
        .agg(F.count(F.lit(1)).alias("exits"))
    )
    out = views.join(exits, URL, "left").select(URL, "views", F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits"))
    return out.withColumn("exit_rate_pct", rate_half_up("exits", "views", 4, 100))


PAGE_EXIT_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM website_pageviews),
last AS (SELECT website_session_id, MAX(website_pageview_id) AS last_pv FROM p GROUP BY 1),
ex AS (SELECT p.pageview_url, COUNT(*) AS exits FROM last JOIN p ON p.website_pageview_id = last.last_pv GROUP BY 1),
v AS (SELECT pageview_url, COUNT(DISTINCT website_pageview_id) AS views FROM p GROUP BY 1)
SELECT v.pageview_url, v.views, COALESCE(ex.exits, 0) AS exits,
       CAST((2000000 * CAST(COALESCE(ex.exits, 0) AS HUGEINT) + v.views) // (2 * v.views) AS DOUBLE) / 10000
         AS exit_rate_pct
FROM v LEFT JOIN ex ON ex.pageview_url = v.pageview_url
"""


def funnel_by_landing_page(pageviews: DataFrame, steps: Sequence[tuple[str, str]] = FUNNEL_STEPS) -> DataFrame:
    """Checkout reach per landing page over all sessions and all time; step order is not required."""
    per = pageviews.groupBy(SID).agg(
        F.min_by(URL, PVID).alias("landing_page"),
        *[F.max(F.col(URL) == url).alias(name) for name, url in steps],
    )
    return per.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.count_if(F.col(name)).alias(name) for name, _ in steps]
    )


FUNNEL_BY_LANDING_PAGE_SQL = """
WITH f AS (SELECT website_session_id, MIN(website_pageview_id) AS first_pv FROM website_pageviews GROUP BY 1),
landing AS (
  SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
  FROM f JOIN website_pageviews p ON p.website_pageview_id = f.first_pv),
flags AS (
  SELECT website_session_id,
         MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS products,
         MAX(CASE WHEN pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS mrfuzzy,
         MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS cart,
         MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS shipping,
         MAX(CASE WHEN pageview_url = '/billing' THEN 1 ELSE 0 END) AS billing,
         MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS thankyou
  FROM website_pageviews GROUP BY 1)
SELECT l.landing_page, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE products = 1) AS products, COUNT(*) FILTER (WHERE mrfuzzy = 1) AS mrfuzzy,
       COUNT(*) FILTER (WHERE cart = 1) AS cart, COUNT(*) FILTER (WHERE shipping = 1) AS shipping,
       COUNT(*) FILTER (WHERE billing = 1) AS billing, COUNT(*) FILTER (WHERE thankyou = 1) AS thankyou
FROM landing l JOIN flags USING (website_session_id)
GROUP BY 1
"""
