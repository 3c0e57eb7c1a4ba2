"""One row per session: the building blocks most reports aggregate.

The feed delivers some rows twice, always as identical copies of a key.  So a
table is deduplicated on its key alone, after its columns are pruned and its
filters applied, which lets Catalyst push both into the Parquet scan.

Scale notes:

* ``dropDuplicates([key])`` hashes on the key, which is unique apart from
  copies, so the shuffle is even, and its output stays hash-partitioned on the
  key.  A later join on the session id then needs no second exchange.
* Per-session aggregates over pageviews and orders use only algebraic
  functions (``min``, ``max``, ``min_by``, ``count``, ``sum``) plus at most one
  ``count_distinct``.  Spark aggregates them partially in every map task, and
  plans the distinct count with a first exchange on ``(session, view id)``.
  A crawler session that owns a large share of all views is therefore split
  across tasks instead of landing in one.
* Pageviews are aggregated per session *before* any join with sessions, so the
  big table never shuffles on the skewed session key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SID = "website_session_id"
PVID = "website_pageview_id"
OID = "order_id"
URL = "pageview_url"


def distinct_by_key(df: DataFrame, key: str, columns: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """Rows of ``df`` restricted by ``where``, pruned to ``key`` and ``columns``, one per key."""
    if where is not None:
        df = df.where(where)
    cols = [key] + [c for c in columns if c != key]
    return df.select(*cols).dropDuplicates([key])


def orders_per_session(orders: DataFrame, with_times: bool = False) -> DataFrame:
    """Distinct orders per session: ``orders`` count and ``revenue_usd`` sum (each order once)."""
    cols = [OID, SID, "price_usd"] + (["created_at"] if with_times else [])
    o = orders.select(*cols).dropDuplicates([OID])
    aggs = [
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_usd").cast("decimal(38,2)").alias("revenue_usd"),
    ]
    if with_times:
        aggs += [F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at")]
    return o.groupBy(SID).agg(*aggs)


def session_orders(
    sessions: DataFrame,
    orders: DataFrame,
    attrs: Sequence[str] = (),
    where: Column | None = None,
    with_times: bool = False,
) -> DataFrame:
    """Each distinct session (after ``where``) with its ``attrs``, order count and revenue.

    Sessions without orders get 0 orders and 0.00 revenue; orders naming a
    session that is not in ``sessions`` appear nowhere.
    """
    s = distinct_by_key(sessions, SID, attrs, where)
    per = orders_per_session(orders, with_times)
    joined = s.join(per, SID, "left")
    out = [F.col(c) for c in s.columns] + [
        F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce(F.col("revenue_usd"), F.lit(0).cast("decimal(38,2)")).alias("revenue_usd"),
    ]
    if with_times:
        out += [F.col("first_order_at"), F.col("last_order_at")]
    return joined.select(*out)


def session_views(
    pageviews: DataFrame,
    where: Column | None = None,
    scope: Column | None = None,
    count_views: bool = True,
    find_single: bool = False,
) -> DataFrame:
    """Per session: first view, its page and time, view count and last view time.

    ``where`` drops rows before aggregating (and is pushed into the scan).
    ``scope`` instead marks which of the remaining views may be the first one:
    ``min_pageview_id``, ``landing_page`` and ``landing_at`` come from in-scope
    views only, while ``pageview_count`` counts every distinct view the
    session has, in scope or not.  Sessions without an in-scope view are
    dropped.  The first view is the lowest view id, even where a late-logged
    view happened earlier.  ``count_views=False`` skips the distinct count,
    which saves one exchange when only the landing page is wanted.
    ``find_single`` adds ``single_view``, true for sessions with exactly one
    distinct view: their lowest and highest view ids are equal, so that needs
    no distinct count.
    """
    pv = pageviews.select(SID, PVID, "created_at", URL)
    if where is not None:
        pv = pv.where(where)
    first_id = F.col(PVID) if scope is None else F.when(scope, F.col(PVID))
    aggs = [
        F.min(first_id).alias("min_pageview_id"),
        F.min_by(URL, first_id).alias("landing_page"),
        F.min_by("created_at", first_id).alias("landing_at"),
    ]
    if count_views:
        aggs.append(F.count_distinct(PVID).alias("pageview_count"))
    if find_single:
        aggs.append((F.min(PVID) == F.max(PVID)).alias("single_view"))
    aggs.append(F.max("created_at").alias("last_view_at"))
    out = pv.groupBy(SID).agg(*aggs)
    if scope is not None:
        out = out.where(F.col("min_pageview_id").isNotNull())
    return out
