"""Checkout funnel of a traffic segment within a time window.

Each session gets one 0/1 flag per step: did it view that exact url inside
the window.  Order does not matter and earlier steps are not required, so a
step's rate over the previous one can exceed 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.ratios import rate_half_up
from clickscope.functions.scopes import PAID_SEARCH, in_window, segment
from clickscope.operators.facts import SID, URL, distinct_by_key
from clickscope.plans.pages import FUNNEL_STEPS


def funnel_session_flags(
    sessions: DataFrame,
    pageviews: DataFrame,
    seg: Mapping[str, str] = PAID_SEARCH,
    steps: Sequence[tuple[str, str]] = FUNNEL_STEPS,
    after_ts: str = "2012-08-05",
    before_ts: str = "2012-09-05",
) -> DataFrame:
    """Per segment session with an in-window view: ``<step>_made_it`` = 1 if it viewed that step's url."""
    flags = (
        pageviews.where(in_window("created_at", after_ts, before_ts))
        .groupBy(SID)
        .agg(*[F.max((F.col(URL) == url).cast("bigint")).alias(f"{name}_made_it") for name, url in steps])
    )
    seg_ids = distinct_by_key(sessions, SID, (), segment(seg))
    return flags.join(seg_ids, SID, "left_semi")


_FLAGS_CTE = """
WITH flags AS (
  SELECT s.website_session_id,
         CAST(MAX(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS BIGINT) AS products_made_it,
         CAST(MAX(CASE WHEN p.pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS BIGINT) AS mrfuzzy_made_it,
         CAST(MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS BIGINT) AS cart_made_it,
         CAST(MAX(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS BIGINT) AS shipping_made_it,
         CAST(MAX(CASE WHEN p.pageview_url = '/billing' THEN 1 ELSE 0 END) AS BIGINT) AS billing_made_it,
         CAST(MAX(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS BIGINT)
           AS thankyou_made_it
  FROM (SELECT DISTINCT website_session_id FROM website_sessions
        WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand') s
  JOIN website_pageviews p ON p.website_session_id = s.website_session_id
  WHERE p.created_at > TIMESTAMP '2012-08-05 00:00:00' AND p.created_at < TIMESTAMP '2012-09-05 00:00:00'
  GROUP BY 1)
"""

FUNNEL_SESSION_FLAGS_SQL = _FLAGS_CTE + "SELECT * FROM flags\n"


def funnel_clickthrough(flags: DataFrame, steps: Sequence[tuple[str, str]] = FUNNEL_STEPS) -> DataFrame:
    """One row of click-through fractions: each step over the previous one, the first over all sessions.

    ``flags`` is the output of ``funnel_session_flags``.  ``overall_rate`` is
    the last step over all sessions.  A zero divisor gives NULL.
    """
    names = [name for name, _ in steps]
    counts = flags.agg(
        F.count(F.lit(1)).alias("n0"), *[F.count_if(F.col(f"{n}_made_it") == 1).alias(f"n{i + 1}") for i, n in enumerate(names)]
    )
    rate_names = ["lander"] + names[:-1]
    cols = [rate_half_up(f"n{i + 1}", f"n{i}").alias(f"{rate_names[i]}_click_rate") for i in range(len(names))]
    cols.append(rate_half_up(f"n{len(names)}", "n0").alias("overall_rate"))
    return counts.select(*cols)


def _clickthrough_sql() -> str:
    names = [n for n, _ in FUNNEL_STEPS]
    counts = ", ".join([f"COUNT(*) FILTER (WHERE {n}_made_it = 1) AS n{i + 1}" for i, n in enumerate(names)])
    rate_names = ["lander"] + names[:-1]

    def r(a: str, b: str) -> str:
        return f"CAST((20000 * CAST({a} AS HUGEINT) + {b}) // (2 * NULLIF({b}, 0)) AS DOUBLE) / 10000"

    rates = ",\n  ".join([f"{r(f'n{i + 1}', f'n{i}')} AS {rate_names[i]}_click_rate" for i in range(len(names))])
    return _FLAGS_CTE + f", c AS (SELECT COUNT(*) AS n0, {counts} FROM flags)\nSELECT\n  {rates},\n  {r('n6', 'n0')} AS overall_rate\nFROM c\n"


FUNNEL_CLICKTHROUGH_SQL = _clickthrough_sql()
