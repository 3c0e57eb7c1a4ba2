"""Token ids as Parquet files that can be read in part.

Documents are stored in the order of their ids, each with the list of its token ids.  The ids are
dictionary-encoded, at most two bytes each for vocabularies of 65,536; document ids, positions and
lengths are delta-encoded.  Row groups and pages are small and have statistics and page indexes, so
that a filter on documents or positions reads just the pages it needs, and a query that doesn't ask
for ``ids`` never touches them.

A second small table, ``files``, has a row for each file: where its tokens begin in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.llm.common import keyed_text
from clickscope.llm.packing import tokenizer


@dataclass(frozen=True)
class Layout:
    """Sizes of the files' parts."""

    row_group_bytes: int = 64 << 20
    page_bytes: int = 128 << 10
    page_rows: int = 2_000

    def options(self) -> dict[str, str]:
        """Options for Spark's Parquet writer: version 2 pages, deltas for numbers, a dictionary for token ids only."""
        return {
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": "true",
            "compression": "zstd",
        }


def _encoded(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """The documents' token ids, in the order of the rows, numbered within each task."""
    columns = [("file", T.IntegerType()), ("place", T.LongType()), ("n_tokens", T.LongType()), ("ids", T.ArrayType(T.IntegerType(), False))]
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(*x) for x in columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, place = tokenizer(tokenizer_path), 0
        file = TaskContext.get().partitionId()
        for batch in batches:
            keys, done = batch.column("doc_id"), 0
            for ids, ends in words.encode_blocks(batch.column("text"), end_id):
                ends = np.append(0, ends)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view("<i4")))
                n = len(lists)
                out = [keys.slice(done, n), pa.array(np.full(n, file, np.int32)), pa.array(place + ends[:-1]), pa.array(np.diff(ends)), lists]
                yield pa.RecordBatch.from_arrays(out, names=schema.names)
                done, place = done + n, place + int(ends[-1])

    return docs.mapInArrow(run, schema)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, files: int | None = None, layout: Layout = Layout(), doc_id: str = "doc_id", text: str = "text") -> str:
    """Encode every whole text, add ``end_id``, and write the ids below ``folder`` in ascending order of ``doc_id``.

    Texts are dealt into ranges of ids, so each task sorts, encodes and writes one file's share; the
    order of the files is that of the ids.  ``files`` sets their number, else Spark does.  A null or
    empty text has just the end id.  Rows without an id come first; rows with one id stay in the
    order in which they are read.  Returns ``folder``.
    """
    rows = keyed_text(docs, doc_id, text).withColumn("row", F.monotonically_increasing_id())
    order = ["doc_id", "row"]  # the row number also spreads an id that very many rows share
    dealt = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
    encoded = _encoded(dealt.sortWithinPartitions(*order).drop("row"), tokenizer_path, end_id)
    encoded.write.mode("overwrite").options(**layout.options()).parquet(f"{folder}/tokens")
    tokens = docs.sparkSession.read.parquet(f"{folder}/tokens")
    held = tokens.groupBy("file").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents"))
    before = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")  # one row for each file
    held.withColumn("first", before).coalesce(1).write.mode("overwrite").parquet(f"{folder}/files")
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``.

    Select columns and filter by ``doc_id`` to read only their pages.
    """
    tokens, files = (spark.read.parquet(f"{folder}/{x}") for x in ("tokens", "files"))
    placed = tokens.join(files.select("file", "first"), "file")
    return placed.select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids")


def read_token_span(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """The documents that hold the corpus's tokens from ``start`` up to ``stop``, with ``ids`` cut to that span.

    The files and places are looked up first, so the scan skips all other row groups and pages.
    """
    files = spark.read.parquet(f"{folder}/files")
    touched = files.where((F.col("first") < stop) & (F.col("first") + F.col("tokens") > start)).agg(F.min("file"), F.max("file")).first()
    tokens = spark.read.parquet(f"{folder}/tokens").where(F.col("file").between(*touched) if touched[0] is not None else F.lit(False))
    at = F.col("first") + F.col("place")
    placed = tokens.join(files.select("file", "first"), "file").where((at < stop) & (at + F.col("n_tokens") > start))
    skipped = F.greatest(F.lit(start) - at, F.lit(0)).cast("int")
    kept = (F.least(F.lit(stop), at + F.col("n_tokens")) - at).cast("int") - skipped
    return placed.select("doc_id", (at + skipped).alias("start"), kept.cast("bigint").alias("n_tokens"), F.slice("ids", skipped + 1, kept).alias("ids"))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``ids`` replaced by ``ids_crc32``: the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    import zlib

    kept = [f for f in tokens.schema if f.name != "ids"]
    schema = T.StructType([*kept, T.StructField("ids_crc32", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data, ends = memoryview(lists.values.to_numpy().astype("<u4")).cast("B"), (lists.offsets.to_numpy() * 4).tolist()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(sums, pa.int64())], names=schema.names)

    return tokens.mapInArrow(run, schema)
