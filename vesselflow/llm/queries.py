"""The operators applied to the whole tables of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselflow.llm import (
    contamination, host_quality, html_text, importance, language_model, mixing, near_duplicates, nearest, repeats, secrets, token_counts, warc,
)
from vesselflow.plans.workspace import discard, new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix of all sources takes, in training order."""
    return mixing.mixed_sizes(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold a benchmark question, as it is or with other values."""
    return contamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it; its source is its host."""
    return host_quality.document_verdicts(_table(spark, root, "documents"))


def word_tokenizer() -> str:
    """The definition of the tokenizer; TOKENIZER_DIR names the folder of vocabularies."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each document's length in bytes and tokens."""
    return token_counts.count_tokens(_table(spark, root, "documents"), word_tokenizer())


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in each document. The tokenizer's words serve as dictionary."""
    return secrets.secret_spans(_table(spark, root, "documents"), secrets.dictionary_of(word_tokenizer()))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """What WARC archives of all pages hold for each page, read back from them."""
    folder = new_work_dir(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), folder, date="2024-01-01T00:00:00Z")
    records = warc.read_archives(spark, folder)
    discard(spark, folder)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    return html_text.extract_text(_table(spark, root, "pages"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's text is under a model of the corpus."""
    return language_model.score_texts(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that stand elsewhere, too."""
    return repeats.without_repeats(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return nearest.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_like_draw(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark."""
    return importance.importance_draw(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
