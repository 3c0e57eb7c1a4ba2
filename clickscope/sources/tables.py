"""Declared schemas and loaders for the six clickstream tables.

Each table is read with its declared schema, so a file with a missing column
or a different type fails at read time instead of producing wrong numbers
later.  Times are ``timestamp_ntz``: the feed carries wall-clock times without
a zone, and keeping them zone-less means the session time zone can never move
a day or month boundary.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SESSIONS = "website_sessions"
PAGEVIEWS = "website_pageviews"
ORDERS = "web_orders"
ORDER_ITEMS = "order_items"
REFUNDS = "order_item_refunds"
PRODUCTS = "products"

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    SESSIONS: _schema(
        ("website_session_id", T.LongType()),
        ("created_at", _TS),
        ("user_id", T.LongType()),
        ("is_repeat_session", T.IntegerType()),
        ("utm_source", T.StringType()),
        ("utm_campaign", T.StringType()),
        ("utm_content", T.StringType()),
        ("device_type", T.StringType()),
        ("http_referer", T.StringType()),
    ),
    PAGEVIEWS: _schema(
        ("website_pageview_id", T.LongType()),
        ("created_at", _TS),
        ("website_session_id", T.LongType()),
        ("pageview_url", T.StringType()),
    ),
    ORDERS: _schema(
        ("order_id", T.LongType()),
        ("created_at", _TS),
        ("website_session_id", T.LongType()),
        ("user_id", T.LongType()),
        ("primary_product_id", T.LongType()),
        ("items_purchased", T.IntegerType()),
        ("price_usd", _MONEY),
        ("cogs_usd", _MONEY),
    ),
    ORDER_ITEMS: _schema(
        ("order_item_id", T.LongType()),
        ("created_at", _TS),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("is_primary_item", T.IntegerType()),
        ("price_usd", _MONEY),
        ("cogs_usd", _MONEY),
    ),
    REFUNDS: _schema(
        ("order_item_refund_id", T.LongType()),
        ("created_at", _TS),
        ("order_item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("refund_amount_usd", _MONEY),
    ),
    PRODUCTS: _schema(
        ("product_id", T.LongType()),
        ("created_at", _TS),
        ("product_name", T.StringType()),
    ),
}

# The first column of every table is its key; repeated deliveries of a key are
# identical copies, which is what lets the analyses deduplicate by key alone.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}


class SchemaMismatch(ValueError):
    """A table on disk lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of one table under a dataset folder.

    A table is either ``<root>/<name>.parquet`` (one file or a folder of
    part files) or a plain ``<root>/<name>`` folder.
    """
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if "://" in candidate or os.path.exists(candidate):
            return candidate
    return f"{root}/{name}.parquet"


def check_schema(name: str, found: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``found`` carries every declared column and type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in SCHEMAS[name].fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read one clickstream table with its declared schema.

    With ``validate`` the file's own schema is compared first (a footer read,
    no data), so a wrong type fails loudly rather than being coerced.
    """
    path = table_path(root, name)
    if validate:
        check_schema(name, spark.read.parquet(path).schema)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass
class Clickstream:
    """The six tables of one dataset, read lazily on first use."""

    spark: SparkSession
    root: str
    validate: bool = True
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, root: str, validate: bool = True) -> "Clickstream":
        return cls(spark, root.rstrip("/"), validate)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.validate)
        return self._cache[name]

    @property
    def sessions(self) -> DataFrame:
        return self.table(SESSIONS)

    @property
    def pageviews(self) -> DataFrame:
        return self.table(PAGEVIEWS)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.table(ORDER_ITEMS)

    @property
    def refunds(self) -> DataFrame:
        return self.table(REFUNDS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)
