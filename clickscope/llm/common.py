"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.plans.outputs import ensure_checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the cluster's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def saved_step(df: DataFrame) -> DataFrame:
    """``saved``, after which the executors' shuffle files that led to the result are removed at once.

    For loops that shuffle much: Spark otherwise keeps those files until its driver collects garbage.
    """
    setting, conf = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", df.sparkSession.conf
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return saved(df.select("*"))  # the setting holds for frames that are made under it
    finally:
        conf.set(setting, before)


def keyed_text(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Only the id and the text, under fixed names, so that no other column can clash."""
    return docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))


def utf8(column: pa.Array) -> list[bytes]:
    """The column's strings as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def text_features(docs: DataFrame, columns: list[T.StructField], compute: Callable[[list[bytes]], list]) -> DataFrame:
    """``doc_id`` with columns that ``compute`` derives from a batch of UTF-8 texts, one list for each column."""
    schema = T.StructType([docs.schema["doc_id"], *columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(utf8(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, made)], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def held_out(doc_id: str, folds: int, fold: int):
    """True for documents of one fold: the CRC-32 of the id's decimal text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def thinned(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, chosen by a hash of ``key``; all rows of a label with fewer.

    There must be few distinct labels: their counts go to the driver.
    """
    counts = rows.groupBy(label).count().collect()
    kept = F.lit(False)
    for value, count in counts:
        share = min(1.0, most / count)
        kept = F.when(F.col(label) == value, F.pmod(F.xxhash64(F.lit("thinned"), F.col(key)), F.lit(1 << 40)) < int(share * (1 << 40))).otherwise(kept)
    return rows.where(kept)
