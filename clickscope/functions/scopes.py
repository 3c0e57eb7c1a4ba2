"""Predicates that scope an analysis: traffic segments and time windows.

Time bounds are strict at both ends, as the shop's reports have always been
written: ``before='2012-11-27'`` keeps everything up to 2012-11-26 23:59:59.
Bounds are zone-less timestamp literals, so Catalyst folds them to constants
and pushes the comparison into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The paid search segment most reports study: Google-style search, non-brand campaign.
PAID_SEARCH: dict[str, str] = {"utm_source": "gsearch", "utm_campaign": "nonbrand"}


def ntz(value: str) -> Column:
    """A ``timestamp_ntz`` literal; a bare date means midnight."""
    return F.lit(value).cast("timestamp_ntz")


def before(col: str | Column, cutoff: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c < ntz(cutoff)


def after(col: str | Column, start: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c > ntz(start)


def in_window(col: str | Column, start: str | None, end: str | None) -> Column:
    """Strict window ``start < col < end``; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & after(col, start)
    if end is not None:
        cond = cond & before(col, end)
    return cond


def segment(values: Mapping[str, str | None]) -> Column:
    """ANDed exact equalities, e.g. ``segment(PAID_SEARCH)``; a ``None`` value tests IS NULL.

    Matching is exact: stray case or blanks in the feed fall outside the segment.
    """
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name).isNull() if value is None else (F.col(name) == F.lit(value)))
    return cond
