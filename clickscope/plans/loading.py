"""Loading the raw feed into clean keyed tables, in full or in daily increments.

``load_clickstream`` reads the six raw tables with their declared schemas
(a missing column or a wrong type fails the load), drops repeated deliveries,
quarantines rows that cannot be trusted, and writes one clean table per input
with one row per key.

``incremental_clickstream_load`` applies the feed as daily batches, keyed on
each table's first column.  Batches are stored log-structured: each batch is
its own partition, replaced whole when rewritten, and a commit log records
which batches are in.  The merged table is, per key, the row of the latest
batch, which is exactly what applying upserts in date order leaves behind.
Applying a batch again rewrites identical content, and a stopped run resumes
after the last committed batch.  The log also keeps a digest of each batch, so
a date that gains rows later is applied again.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clickscope.plans.outputs import read_if_present, write_table
from clickscope.sources.tables import KEYS, ORDERS, PAGEVIEWS, SCHEMAS, SESSIONS, read_table

ALL_TABLES: list[str] = list(SCHEMAS)
INCREMENTAL_TABLES: list[str] = [SESSIONS, PAGEVIEWS, ORDERS]


def load_table(spark: SparkSession, src_root: str, out_root: str, name: str) -> DataFrame:
    """Load one raw table; write its clean and its quarantined rows; return its one-row report.

    A row is quarantined when its key or ``created_at`` is NULL, or when its
    key also carries a different version of the row.  Only the keys with
    several versions are joined back, and they are few in a sound feed, so
    the clean rows are neither shuffled twice nor stored in between.
    Copies collapse before the shuffle, so a heavily repeated row costs none.
    """
    raw = read_table(spark, src_root, name)
    key, cols = KEYS[name], raw.columns
    versions = raw.where(F.col(key).isNotNull()).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
    conflicts = write_table(versions.where("_versions > 1").select(key), f"{out_root}/conflicting_keys/{name}")

    sound = F.col(key).isNotNull() & F.col("created_at").isNotNull()
    clean = write_table(raw.where(sound).distinct().join(conflicts, key, "left_anti").select(*cols), f"{out_root}/clean/{name}")
    why = F.when(F.col(key).isNull(), "null key").when(F.col("created_at").isNull(), "null created_at")
    unsound = raw.where(~sound).withColumn("reason", why)
    conflicting = raw.where(sound).join(conflicts, key, "left_semi").withColumn("reason", F.lit("conflicting versions of the key"))
    bad = unsound.unionByName(conflicting).groupBy(*cols, "reason").agg(F.count(F.lit(1)).alias("_copies"))
    bad = write_table(bad, f"{out_root}/quarantine/{name}")

    counts = (
        raw.agg(F.count(F.lit(1)).alias("rows_read"))
        .crossJoin(clean.agg(F.count(F.lit(1)).alias("rows_kept")))
        .crossJoin(bad.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("quarantined_rows")))
    )
    repeated = F.col("rows_read") - F.col("rows_kept") - F.col("quarantined_rows")
    return counts.select(F.lit(name).alias("table_name"), "rows_read", "rows_kept", repeated.alias("repeated_rows"), "quarantined_rows")


def load_clickstream(spark: SparkSession, src_root: str, out_root: str, tables: Sequence[str] = ALL_TABLES) -> DataFrame:
    """Load every raw table; returns one report row per table.

    Law: ``rows_read = rows_kept + repeated_rows + quarantined_rows``.
    """
    reports = [load_table(spark, src_root, out_root, name) for name in tables]
    return reduce(DataFrame.unionByName, reports)


def _load_sql() -> str:
    parts = []
    for name, schema in SCHEMAS.items():
        key = schema.fields[0].name
        cols = ", ".join(f.name for f in schema.fields)
        parts.append(
            f"""SELECT '{name}' AS table_name, CAST(SUM(c) AS BIGINT) AS rows_read,
       COUNT(*) FILTER (WHERE ok) AS rows_kept,
       CAST(COALESCE(SUM(c - 1) FILTER (WHERE ok), 0) AS BIGINT) AS repeated_rows,
       CAST(COALESCE(SUM(c) FILTER (WHERE NOT ok), 0) AS BIGINT) AS quarantined_rows
FROM (SELECT c, {key} IS NOT NULL AND created_at IS NOT NULL
             AND COUNT(*) OVER (PARTITION BY {key}) = 1 AS ok
      FROM (SELECT {cols}, COUNT(*) AS c FROM {name} GROUP BY ALL))"""
        )
    return "\nUNION ALL\n".join(parts) + "\n"


LOAD_CLICKSTREAM_SQL = _load_sql()


# ---------------------------------------------------------------- increments

def _batches_path(state_root: str, name: str) -> str:
    return f"{state_root}/{name}/batches"


def _commits_path(state_root: str, name: str) -> str:
    return f"{state_root}/{name}/commits"


COMMIT_SCHEMA = "batch_day date, row_count bigint, digest bigint, committed_at bigint"


def committed_batches(spark: SparkSession, state_root: str, name: str) -> dict:
    """What each committed date held when it was last applied, as (rows, digest)."""
    log = read_if_present(spark, _commits_path(state_root, name), COMMIT_SCHEMA)
    if log is None:
        return {}
    last = log.groupBy("batch_day").agg(F.max_by(F.struct("row_count", "digest"), "committed_at").alias("held"))
    return {r["batch_day"]: tuple(r["held"]) for r in last.collect()}


def input_batches(staged: DataFrame) -> dict:
    """The dates of the input, each with its (rows, digest): one entry per calendar date, so the list is small."""
    cols = staged.columns
    # The hash skips NULLs, so their places are hashed as well.
    row = F.xxhash64(*cols, *[F.col(c).isNull() for c in cols])
    days = staged.where(F.col("batch_day").isNotNull()).groupBy("batch_day").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("digest"))
    return {r["batch_day"]: (r["n"], r["digest"]) for r in days.collect()}


def apply_batches(
    spark: SparkSession,
    raw: DataFrame,
    name: str,
    state_root: str,
    days: Sequence | None = None,
    batches_per_job: int = 366,
    max_batches: int | None = None,
) -> list:
    """Upsert daily batches of ``raw`` into the keyed table of ``name``; returns the dates applied.

    ``days=None`` applies every date that is not committed or whose rows have
    changed since, as when some arrive late, oldest first; an explicit list
    re-applies those dates in any case.  ``raw`` must hold all rows of a date
    that it applies.  ``max_batches`` stops after that many batches, to run a
    long backfill in slices.  Each job writes its batches' partitions, then
    appends them to the commit log, so a batch is either fully in or not
    recorded.  A large date is written by several tasks.
    """
    key = KEYS[name]
    staged = raw.withColumn("batch_day", F.to_date("created_at"))
    found = input_batches(staged)
    if days is None:
        done = committed_batches(spark, state_root, name)
        days = [d for d, held in found.items() if done.get(d) != held]
    days = sorted(days)[:max_batches]
    for i in range(0, len(days), batches_per_job):
        chunk = days[i : i + batches_per_job]
        batch = staged.where(F.col("batch_day").isin(chunk)).dropDuplicates([key, "batch_day"])
        (
            batch.hint("rebalance", "batch_day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_day")
            .parquet(_batches_path(state_root, name))
        )
        now = time.time_ns()
        spark.createDataFrame([(d, *found.get(d, (0, None)), now) for d in chunk], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            _commits_path(state_root, name)
        )
    return days


def merged_table(spark: SparkSession, state_root: str, name: str) -> DataFrame:
    """The keyed table after every committed batch: per key, the row of its latest batch."""
    key = KEYS[name]
    committed = sorted(committed_batches(spark, state_root, name))
    # A new schema: StructType.add changes its receiver, and the table schemas are shared.
    schema = StructType([*SCHEMAS[name].fields, StructField("batch_day", DateType())])
    stored = spark.read.schema(schema).parquet(_batches_path(state_root, name))
    stored = stored.where(F.col("batch_day").isin(committed))
    # One aggregate for each column, so that Spark reads and shuffles only those that the caller uses.
    return stored.groupBy(key).agg(*[F.max_by(f.name, "batch_day").alias(f.name) for f in SCHEMAS[name].fields if f.name != key])


def incremental_clickstream_load(
    spark: SparkSession,
    src_root: str,
    state_root: str,
    tables: Sequence[str] = INCREMENTAL_TABLES,
    batches_per_job: int = 366,
) -> DataFrame:
    """Apply all pending daily batches of each table, then report keys in the input against rows stored."""
    rows = []
    for name in tables:
        raw = read_table(spark, src_root, name)
        apply_batches(spark, raw, name, state_root, batches_per_job=batches_per_job)
        key = KEYS[name]
        merged = merged_table(spark, state_root, name)
        keys_in = raw.agg(F.count_distinct(key).alias("distinct_keys"))
        stored = merged.agg(F.count(F.lit(1)).alias("stored_rows"), F.max("created_at").alias("max_created_at"))
        rows.append(keys_in.crossJoin(stored).select(F.lit(name).alias("table_name"), "distinct_keys", "stored_rows", "max_created_at"))
    return reduce(DataFrame.unionByName, rows)


INCREMENTAL_CLICKSTREAM_LOAD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, COUNT(DISTINCT {KEYS[name]}) AS distinct_keys,
       COUNT(DISTINCT {KEYS[name]}) AS stored_rows, MAX(created_at) AS max_created_at FROM {name}"""
    for name in INCREMENTAL_TABLES
) + "\n"
