"""Entry points of the corpus operators: each takes (spark, dataset folder) and returns its whole result.

The folder holds ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings`` as Parquet.
Tokenizer and vocabulary files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.alignment import align_tokens
from clickscope.llm.archives import read_archives, write_archives
from clickscope.llm.common import held_out
from clickscope.llm.decontamination import find_benchmark_items
from clickscope.llm.extraction import extract_text
from clickscope.llm.language import fit_language_model, identify_language
from clickscope.llm.likelihood import score_documents
from clickscope.llm.near_duplicates import near_duplicate_groups
from clickscope.llm.neighbours import nearest_neighbours
from clickscope.llm.packing import pack_documents
from clickscope.llm.passages import repeated_passages
from clickscope.llm.quality import fit_quality_model, score_quality
from clickscope.llm.token_files import read_token_files, with_checksums, write_token_files
from clickscope.llm.whitening import whiten_vectors
from clickscope.plans.outputs import run_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{dataset}/{name}.parquet")


def near_duplicates(spark: SparkSession, dataset: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, dataset, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, dataset: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: one row for each piece, with a checksum of its ids."""
    pieces = pack_documents(table(spark, dataset, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def languages(spark: SparkSession, dataset: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = table(spark, dataset, "documents")
    found = identify_language(docs, fit_language_model(docs.where(~held_out("doc_id", 4, 2))))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, dataset: str) -> DataFrame:
    """Pages written to WARC archives and read back, repeated payloads as revisits."""
    pages = table(spark, dataset, "pages")
    kind = pages.schema["page_id"].dataType
    records = read_archives(write_archives(pages, run_folder(spark, "archives")))
    return records.select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def shared_passages(spark: SparkSession, dataset: str) -> DataFrame:
    """Passages of over 50 words that several documents share, and the document that keeps each."""
    return repeated_passages(table(spark, dataset, "documents"))


def similar_vectors(spark: SparkSession, dataset: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = table(spark, dataset, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def quality_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Quality of every document; a quarter of the labelled documents is held out from learning."""
    docs, labels = table(spark, dataset, "documents"), table(spark, dataset, "labels")
    model = fit_quality_model(docs, labels.where(~held_out("doc_id", 4, 2)))
    return score_quality(docs, model).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, dataset: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(table(spark, dataset, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, dataset: str) -> DataFrame:
    """Documents that hold benchmark items, exactly or with a few edits."""
    return find_benchmark_items(table(spark, dataset, "documents"), table(spark, dataset, "benchmark"))


def document_likelihoods(spark: SparkSession, dataset: str) -> DataFrame:
    """Log10 probability of every document; a fifth of the documents is held out from learning."""
    docs = table(spark, dataset, "documents")
    scores = score_documents(docs, ~held_out("doc_id", 5, 1), tokenizer_file("piece_bpe_32k.model"))
    return scores.withColumn("held_out", held_out("doc_id", 5, 1))


def stored_tokens(spark: SparkSession, dataset: str) -> DataFrame:
    """All documents' token ids written to token files and read back: each one's place, length and checksum."""
    folder = write_token_files(table(spark, dataset, "documents"), run_folder(spark, "tokens"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return with_checksums(read_token_files(spark, folder))


def aligned_tokens(spark: SparkSession, dataset: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    return align_tokens(table(spark, dataset, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def whitened_vectors(spark: SparkSession, dataset: str) -> DataFrame:
    """Every embedding along the 32 leading principal components, scaled to variance 1."""
    return whiten_vectors(table(spark, dataset, "embeddings"))
