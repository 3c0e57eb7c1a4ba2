"""Landing-page and billing-page A/B tests.

The launch of a variant is found in the data (its lowest view id), never
copied by hand: it is a scalar subquery, which Spark evaluates once and uses
as a constant in the filter, so no join with the pageview table is needed.
A variant that never appears gives a NULL launch id, and every comparison with
it is false, so the cohort is simply empty.

The cohort is the segment's sessions with a view at or after the launch and
before the cutoff; each session's arm is the url of its lowest in-scope view
id.  Bounces count every view the session ever logged, so the cohort's
in-scope landing and its total view count come out of one partial aggregation
per session.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.ratios import rate_half_up
from clickscope.functions.scopes import PAID_SEARCH, before, segment
from clickscope.operators.facts import OID, PVID, SID, URL, distinct_by_key, orders_per_session, session_views

# The pandas functions below run on executors; shipping them by value means
# executors need only pandas and numpy, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONTROL = "/home"
VARIANT = "/lander-1"
ARMS: tuple[str, str] = (CONTROL, VARIANT)


def launch_id(pageviews: DataFrame, url: str) -> Column:
    """Lowest view id of ``url`` as a scalar-subquery column (NULL if the page never appears)."""
    return pageviews.where(F.col(URL) == url).agg(F.min(PVID)).scalar()


def _scope(pageviews: DataFrame, variant: str, before_ts: str, include_launch: bool) -> Column:
    launch = launch_id(pageviews, variant)
    since = F.col(PVID) >= launch if include_launch else F.col(PVID) > launch
    return since & before("created_at", before_ts)


def experiment_cohort(
    sessions: DataFrame,
    pageviews: DataFrame,
    seg: Mapping[str, str] = PAID_SEARCH,
    variant: str = VARIANT,
    before_ts: str = "2012-07-28",
    include_launch: bool = True,
) -> DataFrame:
    """Segment sessions with a view since the variant's launch and before the cutoff, with their first such view id.

    ``include_launch=False`` leaves out the launch view itself, as a strict
    ``id > launch`` filter would.
    """
    scoped = session_views(pageviews, where=_scope(pageviews, variant, before_ts, include_launch), count_views=False)
    seg_ids = distinct_by_key(sessions, SID, (), segment(seg))
    return scoped.join(seg_ids, SID, "left_semi").select(SID, "min_pageview_id")


_COHORT_CTE = """
WITH launch AS (SELECT MIN(website_pageview_id) AS id FROM website_pageviews WHERE pageview_url = '/lander-1'),
seg AS (SELECT DISTINCT website_session_id FROM website_sessions
        WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'),
cohort AS (
  SELECT p.website_session_id, MIN(p.website_pageview_id) AS min_pageview_id
  FROM website_pageviews p JOIN seg ON seg.website_session_id = p.website_session_id
  WHERE p.website_pageview_id >= (SELECT id FROM launch) AND p.created_at < TIMESTAMP '2012-07-28 00:00:00'
  GROUP BY 1),
landed AS (
  SELECT DISTINCT c.website_session_id, p.pageview_url AS landing_page
  FROM cohort c JOIN website_pageviews p ON p.website_pageview_id = c.min_pageview_id
  WHERE p.pageview_url IN ('/home', '/lander-1')),
views AS (SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS n FROM website_pageviews GROUP BY 1),
orders AS (SELECT DISTINCT order_id, website_session_id FROM web_orders)
"""

EXPERIMENT_COHORT_SQL = _COHORT_CTE + "SELECT website_session_id, min_pageview_id FROM cohort\n"


def landing_sessions(
    sessions: DataFrame,
    pageviews: DataFrame,
    seg: Mapping[str, str] = PAID_SEARCH,
    arms: Sequence[str] = ARMS,
    before_ts: str = "2012-07-28",
    include_launch: bool = True,
    find_single: bool = False,
) -> DataFrame:
    """Cohort sessions landing on one of the ``arms`` (the last arm is the variant), with ``landing_page``.

    ``find_single`` adds ``single_view``: whether the whole log has just one view of the session.
    """
    scope = _scope(pageviews, arms[-1], before_ts, include_launch)
    if find_single:
        v = session_views(pageviews, scope=scope, count_views=False, find_single=True)
    else:
        v = session_views(pageviews, where=scope, count_views=False)
    seg_ids = distinct_by_key(sessions, SID, (), segment(seg))
    cols = [SID, "landing_page"] + (["single_view"] if find_single else [])
    return v.where(F.col("landing_page").isin(list(arms))).join(seg_ids, SID, "left_semi").select(*cols)


def session_landing_page(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Landing page of each paid landing-test session, from its first in-scope view."""
    return landing_sessions(sessions, pageviews)


SESSION_LANDING_PAGE_SQL = _COHORT_CTE + "SELECT website_session_id, landing_page FROM landed\n"


def bounced_sessions(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Landing-test sessions that logged exactly one distinct view, at any time."""
    single = landing_sessions(sessions, pageviews, find_single=True).where("single_view")
    return single.select(SID, "landing_page", F.lit(1).cast("bigint").alias("pageview_count"))


BOUNCED_SESSIONS_SQL = _COHORT_CTE + """
SELECT l.website_session_id, l.landing_page, v.n AS pageview_count
FROM landed l JOIN views v USING (website_session_id) WHERE v.n = 1
"""


def landing_test_bounce(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Sessions, bounced sessions and bounce rate % per landing-test arm."""
    ls = landing_sessions(sessions, pageviews, find_single=True)
    g = ls.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("single_view").alias("bounced_sessions")
    )
    return g.withColumn("bounce_rate_pct", rate_half_up("bounced_sessions", "sessions", 4, 100)).orderBy("landing_page")


LANDING_TEST_BOUNCE_SQL = _COHORT_CTE + """
SELECT l.landing_page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE v.n = 1) AS bounced_sessions,
       CAST((2000000 * CAST(COUNT(*) FILTER (WHERE v.n = 1) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000
         AS bounce_rate_pct
FROM landed l JOIN views v USING (website_session_id) GROUP BY 1
"""


def cohort_orders(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Each landing-test session with each of its distinct orders; one row with a NULL order when it has none."""
    ls = landing_sessions(sessions, pageviews)
    o = orders.select(OID, SID).dropDuplicates([OID])
    return ls.join(o, SID, "left").select(SID, "landing_page", OID)


COHORT_ORDERS_SQL = _COHORT_CTE + """
SELECT l.website_session_id, l.landing_page, o.order_id
FROM landed l LEFT JOIN orders o USING (website_session_id)
"""


def _arm_orders(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, find_single: bool) -> DataFrame:
    ls = landing_sessions(sessions, pageviews, find_single=find_single)
    per = orders_per_session(orders).select(SID, "orders")
    return ls.join(per, SID, "left").withColumn("orders", F.coalesce("orders", F.lit(0)).cast("bigint"))


def landing_test_conversion(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and conversion rate (a fraction) per landing-test arm."""
    g = _arm_orders(sessions, pageviews, orders, False).groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("bigint").alias("orders")
    )
    return g.withColumn("conv_rate", rate_half_up("orders", "sessions")).orderBy("landing_page")


LANDING_TEST_CONVERSION_SQL = _COHORT_CTE + """
SELECT l.landing_page, COUNT(DISTINCT l.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
       CAST((20000 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) + COUNT(DISTINCT l.website_session_id))
            // (2 * COUNT(DISTINCT l.website_session_id)) AS DOUBLE) / 10000 AS conv_rate
FROM landed l LEFT JOIN orders o USING (website_session_id) GROUP BY 1
"""


def landing_test_report(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, variant: str = VARIANT
) -> DataFrame:
    """The whole landing test per arm: launch id, sessions, bounces, orders, bounce rate % and conversion."""
    g = _arm_orders(sessions, pageviews, orders, True).groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("single_view").alias("bounced"),
        F.sum("orders").cast("bigint").alias("orders"),
    )
    return g.select(
        "landing_page",
        launch_id(pageviews, variant).alias("launch_id"),
        "sessions",
        "bounced",
        "orders",
        rate_half_up("bounced", "sessions", 4, 100).alias("bounce_rate_pct"),
        rate_half_up("orders", "sessions").alias("conv_rate"),
    ).orderBy("landing_page")


LANDING_TEST_REPORT_SQL = _COHORT_CTE + """
, per AS (
  SELECT l.website_session_id, l.landing_page, v.n, COUNT(o.order_id) AS orders
  FROM landed l JOIN views v USING (website_session_id) LEFT JOIN orders o USING (website_session_id)
  GROUP BY ALL)
SELECT landing_page, (SELECT id FROM launch) AS launch_id, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE n = 1) AS bounced, CAST(SUM(orders) AS BIGINT) AS orders,
       CAST((2000000 * CAST(COUNT(*) FILTER (WHERE n = 1) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000
         AS bounce_rate_pct,
       CAST((20000 * CAST(SUM(orders) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000 AS conv_rate
FROM per GROUP BY 1
"""


@F.pandas_udf(T.DoubleType())
def _two_sided_normal_tail(z: pd.Series) -> pd.Series:
    """P(|N(0,1)| >= |z|) = erfc(|z| / sqrt 2); small helper on a one-row column."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)) if v is not None and not math.isnan(v) else None)


def landing_test_significance(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Pooled two-proportion z-test of converting sessions, variant versus control."""
    per = _arm_orders(sessions, pageviews, orders, False)
    c, v = F.col("landing_page") == CONTROL, F.col("landing_page") == VARIANT
    g = per.agg(
        F.count_if(c).alias("n_c"),
        F.count_if(c & (F.col("orders") > 0)).alias("x_c"),
        F.count_if(v).alias("n_v"),
        F.count_if(v & (F.col("orders") > 0)).alias("x_v"),
    )
    n_c, x_c, n_v, x_v = (F.col(k).cast("double") for k in ("n_c", "x_c", "n_v", "x_v"))
    p_c = x_c / F.nullif(n_c, F.lit(0.0))
    p_v = x_v / F.nullif(n_v, F.lit(0.0))
    pooled = (x_c + x_v) / F.nullif(n_c + n_v, F.lit(0.0))
    se = F.sqrt(pooled * (1 - pooled) * (1 / F.nullif(n_c, F.lit(0.0)) + 1 / F.nullif(n_v, F.lit(0.0))))
    z = (p_v - p_c) / F.nullif(se, F.lit(0.0))
    out = g.select("n_c", "x_c", "n_v", "x_v", p_c.alias("p_c"), p_v.alias("p_v"), z.alias("z"))
    return out.withColumn("p_value", F.when(F.col("z").isNotNull(), _two_sided_normal_tail(F.col("z"))))


def last_control_session(
    sessions: DataFrame,
    pageviews: DataFrame,
    seg: Mapping[str, str] = PAID_SEARCH,
    control: str = CONTROL,
    before_ts: str = "2012-11-27",
) -> DataFrame:
    """One row: the highest segment session id with a view of the control page before the cutoff."""
    viewed = pageviews.where((F.col(URL) == control) & before("created_at", before_ts)).select(SID).distinct()
    seg_ids = distinct_by_key(sessions, SID, (), segment(seg))
    return viewed.join(seg_ids, SID, "left_semi").agg(F.max(SID).alias("last_session_id"))


_LAST_CONTROL = """
SELECT MAX(s.website_session_id) FROM website_sessions s JOIN website_pageviews p
  ON p.website_session_id = s.website_session_id
WHERE p.created_at < TIMESTAMP '2012-11-27 00:00:00' AND p.pageview_url = '/home'
  AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'"""

LAST_CONTROL_SESSION_SQL = f"SELECT ({_LAST_CONTROL}) AS last_session_id\n"


def sessions_since_test(
    sessions: DataFrame, pageviews: DataFrame, seg: Mapping[str, str] = PAID_SEARCH, before_ts: str = "2012-11-27"
) -> DataFrame:
    """One row: segment sessions created before the cutoff with an id above the last control session."""
    threshold = last_control_session(sessions, pageviews, seg, before_ts=before_ts).scalar()
    later = sessions.where(segment(seg) & before("created_at", before_ts) & (F.col(SID) > threshold))
    return later.agg(F.count_distinct(SID).alias("sessions"))


SESSIONS_SINCE_TEST_SQL = f"""
SELECT COUNT(DISTINCT website_session_id) AS sessions FROM website_sessions
WHERE created_at < TIMESTAMP '2012-11-27 00:00:00' AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
  AND website_session_id > ({_LAST_CONTROL})
"""


def incremental_orders(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Extra orders from the landing test: (variant rate - control rate) x later segment sessions.

    Rates are rounded to four places first, and the product is rounded half
    away from zero.  All arithmetic is in integer units of 1e-4, so no binary
    fraction can tip a tie.
    """
    arms = landing_test_conversion(sessions, pageviews, orders)
    units = F.round(F.col("conv_rate") * 10000).cast("bigint")
    rates = arms.agg(
        F.max(F.when(F.col("landing_page") == CONTROL, units)).alias("c"),
        F.max(F.when(F.col("landing_page") == VARIANT, units)).alias("v"),
    )
    later = sessions_since_test(sessions, pageviews)
    return lift_report(rates.crossJoin(later))


def lift_report(rates: DataFrame) -> DataFrame:
    """From ``c`` and ``v`` (arm rates in units of 1e-4) and ``sessions``: rates, lift and extra orders.

    ``incremental_orders`` is ``lift x sessions`` rounded half away from zero;
    any NULL input gives NULL.
    """
    lift = F.col("v") - F.col("c")
    prod = lift * F.col("sessions")
    incr = F.signum(prod).cast("bigint") * F.call_function("div", F.abs(prod) * 2 + 10000, F.lit(20000))
    return rates.select(
        (F.col("c") / 10000.0).alias("control_rate"),
        (F.col("v") / 10000.0).alias("variant_rate"),
        (lift / 10000.0).alias("lift"),
        "sessions",
        incr.cast("bigint").alias("incremental_orders"),
    )


INCREMENTAL_ORDERS_SQL = _COHORT_CTE + f"""
, arm AS (
  SELECT l.landing_page, (20000 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) + COUNT(DISTINCT l.website_session_id))
            // (2 * COUNT(DISTINCT l.website_session_id)) AS u
  FROM landed l LEFT JOIN orders o USING (website_session_id) GROUP BY 1),
r AS (SELECT MAX(u) FILTER (WHERE landing_page = '/home') AS c, MAX(u) FILTER (WHERE landing_page = '/lander-1') AS v
      FROM arm),
later AS (
  SELECT COUNT(DISTINCT website_session_id) AS sessions FROM website_sessions
  WHERE created_at < TIMESTAMP '2012-11-27 00:00:00' AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
    AND website_session_id > ({_LAST_CONTROL}))
SELECT CAST(c AS DOUBLE) / 10000 AS control_rate, CAST(v AS DOUBLE) / 10000 AS variant_rate,
       CAST(v - c AS DOUBLE) / 10000 AS lift, sessions,
       CAST(sign((v - c) * sessions) * ((abs((v - c) * sessions) * 2 + 10000) // 20000) AS BIGINT) AS incremental_orders
FROM r, later
"""


def billing_test_conversion(
    pageviews: DataFrame,
    orders: DataFrame,
    pages: Sequence[str] = ("/billing", "/billing-2"),
    before_ts: str = "2012-11-10",
) -> DataFrame:
    """Sessions, orders and order % per billing page seen since the new page launched, all traffic.

    A session that saw both pages counts in both rows, with all its orders.
    """
    launch = launch_id(pageviews, pages[-1])
    seen = (
        pageviews.where(F.col(URL).isin(list(pages)) & (F.col(PVID) >= launch) & before("created_at", before_ts))
        .groupBy(SID)
        .agg(F.collect_set(URL).alias("seen"))
    )
    per = orders_per_session(orders).select(SID, "orders")
    joined = seen.join(per, SID, "left").select(
        F.explode("seen").alias("billing_version_seen"), F.coalesce("orders", F.lit(0)).alias("orders")
    )
    g = joined.groupBy("billing_version_seen").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("bigint").alias("orders")
    )
    return g.withColumn("billing_to_order_pct", rate_half_up("orders", "sessions", 4, 100)).orderBy("billing_version_seen")


BILLING_TEST_CONVERSION_SQL = """
WITH launch AS (SELECT MIN(website_pageview_id) AS id FROM website_pageviews WHERE pageview_url = '/billing-2'),
seen AS (
  SELECT DISTINCT website_session_id, pageview_url FROM website_pageviews
  WHERE website_pageview_id >= (SELECT id FROM launch) AND created_at < TIMESTAMP '2012-11-10 00:00:00'
    AND pageview_url IN ('/billing', '/billing-2'))
SELECT s.pageview_url AS billing_version_seen, COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST((2000000 * CAST(COUNT(DISTINCT o.order_id) AS HUGEINT) + COUNT(DISTINCT s.website_session_id))
            // (2 * COUNT(DISTINCT s.website_session_id)) AS DOUBLE) / 10000 AS billing_to_order_pct
FROM seen s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
GROUP BY 1
"""
