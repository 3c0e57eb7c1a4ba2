"""Canonical forms of values that the feed spells in several ways."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_page(url: str | Column = "pageview_url") -> Column:
    """A url's page: lower case, without tracking query and trailing slashes."""
    return F.lower(F.rtrim(F.substring_index(url, "?", 1), F.lit("/")))


def clean_label(value: str | Column) -> Column:
    """Lower case without outer blanks; an empty label is NULL."""
    return F.nullif(F.lower(F.trim(value)), F.lit(""))


def clean_channel() -> Column:
    """``paid_<source>`` for sessions with a source, else ``organic`` with a referrer or ``direct`` without."""
    paid = F.concat(F.lit("paid_"), clean_label("utm_source"))
    return F.coalesce(paid, F.when(F.col("http_referer").isNotNull(), "organic").otherwise("direct"))


#: The same rules in DuckDB SQL, over columns of the feed's names.
CLEAN_PAGE_SQL = "lower(rtrim(split_part(pageview_url, '?', 1), '/'))"
CLEAN_CHANNEL_SQL = (
    "CASE WHEN trim(utm_source, ' ') <> '' THEN 'paid_' || lower(trim(utm_source, ' ')) "
    "WHEN http_referer IS NOT NULL THEN 'organic' ELSE 'direct' END"
)
