"""What the landing-page test earned, and when it could have been stopped.

Both reports reduce the test to a few rows first: sessions per arm and amount spent, or sessions and
buyers per arm and day.  The statistics work on those rows, so they cost the same at any traffic.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.scopes import PAID_SEARCH, segment
from clickscope.operators.facts import SID, distinct_by_key, orders_per_session, session_views
from clickscope.plans.experiments import ARMS, CONTROL, VARIANT, _COHORT_CTE, _LAST_CONTROL, _scope, sessions_since_test

# The pandas function below runs on executors, which then need only pandas and numpy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ordering sessions that an arm needs before its revenue says anything about the range.
ENOUGH_ORDERS = 10


def session_arms(sessions: DataFrame, pageviews: DataFrame, before_ts: str = "2012-07-28") -> DataFrame:
    """Each paid session in the test with the ``landing_page`` that decides its arm, and the time ``landing_at`` of that view."""
    landed = session_views(pageviews, where=_scope(pageviews, VARIANT, before_ts, True), count_views=False)
    paid = distinct_by_key(sessions, SID, (), segment(PAID_SEARCH))
    return landed.where(F.col("landing_page").isin(*ARMS)).join(paid, SID, "left_semi").select(SID, "landing_page", "landing_at")


def resampled_means(amounts: np.ndarray, sessions: np.ndarray, seeds: list[int], resamples: int) -> np.ndarray:
    """Mean revenue of ``resamples`` Poisson bootstrap samples.

    Every session would enter a sample Poisson(1) times.  Sessions with one amount are alike, and
    their times add up to Poisson(count), so one draw for each amount gives the same samples.
    """
    drawn = np.array([np.random.default_rng(seed).poisson(n, resamples) for seed, n in zip(seeds, sessions)])
    return amounts @ drawn / np.maximum(drawn.sum(axis=0), 1)


def revenue_range(spent: pd.DataFrame, level: float = 0.95, resamples: int = 10_000) -> tuple[float | None, float | None]:
    """Limits of the variant's extra revenue per session; ``spent`` has ``arm``, ``amount`` and ``sessions``.

    NULL if an arm has fewer than ``ENOUGH_ORDERS`` sessions with revenue.  The draws are seeded by arm
    and amount, so the result doesn't depend on how Spark deals the rows.
    """
    means = []
    for arm in ARMS:
        mine = spent[spent.arm == arm].sort_values("amount")
        if mine.sessions[mine.amount > 0].sum() < ENOUGH_ORDERS:
            return None, None
        seeds = [zlib.crc32(f"{arm} {x:.2f}".encode()) for x in mine.amount]
        means.append(resampled_means(mine.amount.to_numpy(float), mine.sessions.to_numpy(), seeds, resamples))
    low, high = np.quantile(means[1] - means[0], [(1 - level) / 2, (1 + level) / 2])
    return float(low), float(high)


def landing_test_revenue(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: revenue per session in each arm, and what the variant's lead earned in later sessions, with its 95 % range.

    The range comes from a bootstrap over the sessions of each arm.
    """
    revenue = orders_per_session(orders).select(SID, "revenue_usd")
    spent = session_arms(sessions, pageviews).join(revenue, SID, "left")
    amount = F.coalesce("revenue_usd", F.lit(0)).cast("decimal(38,2)")
    spent = spent.groupBy(F.col("landing_page").alias("arm"), amount.alias("amount")).agg(F.count(F.lit(1)).alias("sessions"))

    def limits(rows: pd.DataFrame) -> pd.DataFrame:
        rows["amount"] = rows["amount"].astype(float)
        return pd.DataFrame([revenue_range(rows)], columns=["low", "high"], dtype=object)

    # One row for each arm and amount spent: as few as there are prices.
    ranges = spent.groupBy().applyInPandas(limits, "low double, high double").agg(F.max("low").alias("low"), F.max("high").alias("high"))

    def arm(url: str, name: str) -> list[Column]:
        mine = F.col("arm") == url
        count = F.coalesce(F.sum(F.when(mine, F.col("sessions"))), F.lit(0)).cast("bigint")
        money = F.coalesce(F.sum(F.when(mine, F.col("amount") * F.col("sessions"))), F.lit(0)).cast("decimal(38,2)")
        return [count.alias(f"{name}_sessions"), money.alias(f"{name}_revenue_usd"), F.try_divide(money.cast("double"), count).alias(f"{name}_revenue_per_session")]

    arms = spent.agg(*arm(CONTROL, "control"), *arm(VARIANT, "variant"))
    later = sessions_since_test(sessions, pageviews).withColumnRenamed("sessions", "later_sessions")
    whole = arms.crossJoin(later).crossJoin(ranges)  # one row each
    lead = F.col("variant_revenue_per_session") - F.col("control_revenue_per_session")
    extras = {"extra_revenue_usd": lead, "extra_low_usd": F.col("low"), "extra_high_usd": F.col("high")}
    return whole.select(*arms.columns, "later_sessions", *((F.col("later_sessions") * x).alias(k) for k, x in extras.items()))


#: All columns but the range, which is drawn.
LANDING_TEST_REVENUE_TOTALS_SQL = _COHORT_CTE + f"""
, o AS (SELECT website_session_id, SUM(price_usd) AS usd FROM (SELECT DISTINCT * FROM web_orders) GROUP BY 1),
arm AS (SELECT landing_page, COUNT(*) AS n, COALESCE(SUM(usd), 0) AS usd FROM landed LEFT JOIN o USING (website_session_id) GROUP BY 1),
t AS (SELECT COALESCE(SUM(n) FILTER (WHERE landing_page = '/home'), 0)::BIGINT AS cn, COALESCE(SUM(usd) FILTER (WHERE landing_page = '/home'), 0) AS cu,
             COALESCE(SUM(n) FILTER (WHERE landing_page = '/lander-1'), 0)::BIGINT AS vn, COALESCE(SUM(usd) FILTER (WHERE landing_page = '/lander-1'), 0) AS vu FROM arm),
later AS (SELECT COUNT(DISTINCT website_session_id) AS n FROM website_sessions
          WHERE created_at < TIMESTAMP '2012-11-27 00:00:00' AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
            AND website_session_id > ({_LAST_CONTROL}))
SELECT cn AS control_sessions, CAST(cu AS DECIMAL(38,2)) AS control_revenue_usd, cu::DOUBLE / nullif(cn, 0) AS control_revenue_per_session,
       vn AS variant_sessions, CAST(vu AS DECIMAL(38,2)) AS variant_revenue_usd, vu::DOUBLE / nullif(vn, 0) AS variant_revenue_per_session,
       later.n AS later_sessions, later.n * (vu::DOUBLE / nullif(vn, 0) - cu::DOUBLE / nullif(cn, 0)) AS extra_revenue_usd
FROM t, later
"""


def sequential_p_values(daily: DataFrame, prior_variance: float = 1e-4) -> DataFrame:
    """Running totals and an always-valid p-value for each day of a test with two arms.

    ``daily`` has ``test_date``, ``control_sessions``, ``control_buyers``, ``variant_sessions`` and
    ``variant_buyers``.  The evidence is the likelihood ratio of a normal mixture of differences in
    conversion against no difference; whoever stops at the first p-value below 5 % is wrong in at
    most about 5 % of tests without a difference, however often they look.
    """
    so_far = Window.orderBy("test_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each day
    counts = ["control_sessions", "control_buyers", "variant_sessions", "variant_buyers"]
    totals = daily.select("test_date", *(F.sum(c).over(so_far).cast("bigint").alias(c) for c in counts))
    nc, xc, nv, xv = (F.col(c).cast("double") for c in counts)
    pooled = (xc + xv) / (nc + nv)
    known = totals.withColumn("lead", F.try_divide(xv, nv) - F.try_divide(xc, nc))
    known = known.withColumn("variance", pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), nc) + F.try_divide(F.lit(1.0), nv)))
    v, t = F.col("variance"), F.lit(prior_variance)
    # The inverse of the evidence: it goes to 0, where the evidence itself could leave the range of doubles.
    inverse = F.sqrt((v + t) / v) * F.exp(-t * F.pow("lead", F.lit(2)) / (2 * v * (v + t)))
    p_value = F.least(F.lit(1.0), F.min(F.when(v > 0, inverse).otherwise(1.0)).over(so_far))
    return known.select("test_date", *counts, p_value.alias("p_value")).withColumn("decided", F.col("p_value") < 0.05)


def landing_test_monitor(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """The landing-page test as it stood each day: sessions and buyers per arm so far, and whether it is decided."""
    buyers = orders.select(SID, F.lit(1).alias("bought")).distinct()
    arms = session_arms(sessions, pageviews).join(buyers, SID, "left")
    columns = []
    for url, name in ((CONTROL, "control"), (VARIANT, "variant")):
        mine = F.col("landing_page") == url
        columns += [F.count_if(mine).alias(f"{name}_sessions"), F.count_if(mine & F.col("bought").isNotNull()).alias(f"{name}_buyers")]
    return sequential_p_values(arms.groupBy(F.to_date("landing_at").alias("test_date")).agg(*columns))


LANDING_TEST_MONITOR_SQL = _COHORT_CTE + """
, d AS (
  SELECT CAST(p.created_at AS DATE) AS test_date, l.landing_page, l.website_session_id,
         l.website_session_id IN (SELECT website_session_id FROM web_orders) AS bought
  FROM landed l JOIN cohort c USING (website_session_id)
  JOIN (SELECT DISTINCT website_pageview_id, created_at FROM website_pageviews) p ON p.website_pageview_id = c.min_pageview_id),
days AS (SELECT DISTINCT test_date FROM d),
t AS (SELECT days.test_date, COUNT(*) FILTER (WHERE landing_page = '/home') AS nc, COUNT(*) FILTER (WHERE landing_page = '/home' AND bought) AS xc,
             COUNT(*) FILTER (WHERE landing_page = '/lander-1') AS nv, COUNT(*) FILTER (WHERE landing_page = '/lander-1' AND bought) AS xv
      FROM days JOIN d ON d.test_date <= days.test_date GROUP BY 1),
v AS (SELECT *, xv / nullif(nv, 0) - xc / nullif(nc, 0) AS diff,
             (xc + xv) / (nc + nv) * (1 - (xc + xv) / (nc + nv)) * (1 / nullif(nc, 0) + 1 / nullif(nv, 0)) AS var FROM t),
e AS (SELECT *, CASE WHEN var > 0 THEN sqrt(var / (var + 0.0001)) * exp(0.0001 * diff * diff / (2 * var * (var + 0.0001))) ELSE 1 END AS evidence FROM v),
p AS (SELECT *, LEAST(1.0::DOUBLE, MIN(1 / evidence) OVER (ORDER BY test_date)) AS p_value FROM e)
SELECT test_date, nc AS control_sessions, xc AS control_buyers, nv AS variant_sessions, xv AS variant_buyers, p_value, p_value < 0.05 AS decided FROM p
"""
