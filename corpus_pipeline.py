"""Training sequences from raw documents, in five stages.

Each stage takes ``(spark, docs, dataset folder)`` and returns the documents it keeps; the last one
returns packed sequences.  ``run`` writes every stage's result as Parquet and reads it again for the
next one, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.decontamination import without_benchmark_items
from clickscope.llm.near_duplicates import without_near_duplicates
from clickscope.llm.packing import pack_documents
from clickscope.llm.passages import without_repeats
from clickscope.llm.quality import fit_quality_model, keep_good
from clickscope.llm.queries import table, tokenizer_file
from clickscope.plans.outputs import run_folder, write_table


def keep_quality(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    return keep_good(docs, fit_quality_model(docs, table(spark, dataset, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """Cut passages that another document keeps, and count the characters that are left."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_benchmark_items(docs, table(spark, dataset, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs, folder = table(spark, dataset, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, dataset), f"{folder}/{i}")
    return docs
