"""The corpus operators applied to the tables of a folder, with their usual settings.

Each function takes the session and a folder of ``<table>.parquet`` and returns a
digest of the whole table: ids, counts, verdicts and hashes instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontaminate,
    fertility,
    fingerprints,
    language_id,
    near_duplicates,
    repeated_passages,
    shared_bytes,
    source_mix,
    token_alignment,
    toxicity,
    url_filter,
)
from ledgerline.llm.language_id import fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in groups that share 80% of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), width=4, similarity=80)


def shared_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without 50-byte strings that an earlier document has too."""
    return shared_bytes.without_shared_bytes(_table(spark, folder, "documents"), width=50).drop("kept")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), "contaminated"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of the sources by weight."""
    mix = source_mix.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def tokenizer_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like clean prose to two public tokenizers."""
    found = fertility.judge_fertility(_table(spark, folder, "documents"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*counts, *[name for k in (0, 1) for name in fertility.measure_names(k)])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from two of three labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.learn_toxicity(labels.where(~held_out), docs)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur more than once."""
    found = repeated_passages.without_repeated_passages(_table(spark, folder, "documents"), width=35)
    return found.drop("kept_text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to fetch, by their addresses."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), url_filter.labelled_urls(spark))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.align_tokenizers(_table(spark, folder, "documents"), *files)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its text with another ending."""
    return fingerprints.fingerprint_documents(_table(spark, folder, "documents"))
