"""How visitors move between pages: transitions, exits, visits split by inactivity, and Markov views of the site.

Every view is paired with the next view of its session in id order; the last
view of a session goes to ``exit``.  The pairing uses the skew-split window of
``operators.sequences`` so the crawler session spreads over many tasks.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.operators.facts import PVID, SID, URL
from clickscope.operators.graph import absorption_probability, page_rank
from clickscope.operators.sequences import gap_runs, next_in_group
from clickscope.plans.outputs import ensure_checkpoint_dir

EXIT = "exit"
THANK_YOU = "/thank-you-for-your-order"


def view_transitions(pageviews: DataFrame, exit_value: str | bytes | None = None, ids_per_bucket: int = 1 << 20) -> DataFrame:
    """``(website_session_id, from_url, to_url)`` for each view and the next one of its session, by view id.

    With ``exit_value``, the last view of a session leads there.
    """
    pairs = next_in_group(pageviews, SID, [PVID], URL, F.floor(F.col(PVID) / ids_per_bucket), exit_value)
    return pairs.select(SID, F.col("from_value").alias("from_url"), F.col("to_value").alias("to_url"))


def page_next_transitions(pageviews: DataFrame) -> DataFrame:
    """Moves from each url to the next url viewed in the same session: moves and distinct sessions per pair."""
    return view_transitions(pageviews).groupBy("from_url", "to_url").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct(SID).alias("sessions")
    )


PAGE_NEXT_TRANSITIONS_SQL = """
WITH p AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews),
t AS (SELECT website_session_id, pageview_url AS from_url,
             LEAD(pageview_url) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS to_url
      FROM p)
SELECT from_url, to_url, COUNT(*) AS transitions, COUNT(DISTINCT website_session_id) AS sessions
FROM t WHERE to_url IS NOT NULL GROUP BY 1, 2
"""


def inactivity_session_split(pageviews: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Per session: distinct views, visits separated by more than ``gap_seconds`` of inactivity, longest visit."""
    views = pageviews.select(SID, PVID, "created_at").distinct()
    runs = gap_runs(views, SID, "created_at", PVID, gap_seconds, bucket_seconds)
    return runs.select(SID, F.col("rows").alias("views"), F.col("runs").alias("visits"), F.col("longest_run").alias("longest_visit_views"))


INACTIVITY_SESSION_SPLIT_SQL = """
WITH p AS (SELECT DISTINCT website_pageview_id, website_session_id, created_at FROM website_pageviews),
g AS (SELECT *, CASE WHEN LAG(created_at) OVER w IS NULL
                      OR epoch(created_at) - epoch(LAG(created_at) OVER w) > 1800 THEN 1 ELSE 0 END AS brk
      FROM p WINDOW w AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)),
r AS (SELECT *, SUM(brk) OVER (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id
                               ROWS UNBOUNDED PRECEDING) AS visit FROM g),
v AS (SELECT website_session_id, visit, COUNT(*) AS n FROM r GROUP BY 1, 2)
SELECT website_session_id, CAST(SUM(n) AS BIGINT) AS views, COUNT(*) AS visits, MAX(n) AS longest_visit_views
FROM v GROUP BY 1
"""


def _page_key(url: str) -> bytes:
    """``_page_keys`` of one url."""
    return hashlib.sha256(url.encode()).digest()[:16]


def _page_keys() -> Column:
    """Half of a url's SHA-256, which stands for the url: click ids can make the urls themselves very long."""
    return F.substring(F.unhex(F.sha2(F.col(URL), 256)), 1, 16)


def page_edges(pageviews: DataFrame, with_exit: bool) -> DataFrame:
    """Weighted edges ``(src, dst, weight)`` between the urls' keys from all sessions' transitions."""
    t = view_transitions(pageviews.withColumn(URL, _page_keys()), exit_value=_page_key(EXIT) if with_exit else None)
    edges = t.groupBy(F.col("from_url").alias("src"), F.col("to_url").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))
    ensure_checkpoint_dir(pageviews.sparkSession)
    return edges.checkpoint()  # read several times


def _with_urls(values: DataFrame, pageviews: DataFrame, name: str) -> DataFrame:
    """``x`` of every url as column ``name``, from rows ``(node, x)`` by the urls' keys."""
    urls = pageviews.select(URL).distinct().withColumn("key", _page_keys())
    return urls.join(values, F.col("key").eqNullSafe(F.col("node"))).select(URL, F.col("x").alias(name))


def checkout_absorption_probability(pageviews: DataFrame, target: str = THANK_YOU) -> DataFrame:
    """Per url: chance a visitor there eventually reaches the thank-you page before leaving the site."""
    h = absorption_probability(page_edges(pageviews, with_exit=True), _page_key(target))
    return _with_urls(h, pageviews, "probability").where(F.col(URL) != EXIT)


def page_transition_rank(pageviews: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of urls over the page-to-page transition graph (exits ignored)."""
    edges = page_edges(pageviews, with_exit=False)
    keys = pageviews.select(_page_keys().alias("node")).distinct()
    return _with_urls(page_rank(edges, keys, damping), pageviews, "rank")
