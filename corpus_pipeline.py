"""From raw documents to a training mix: language, copies, passages, benchmarks, sources.

Each stage takes (spark, docs, sf_dir), works on all documents that its predecessor kept
and returns them with their columns; the last returns the mix itself. Rows that share a
doc_id are expected to be copies: a stage's verdict on an id holds for all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import contamination
from ledgerline.llm.language_id import UNKNOWN, identify_languages, learn_languages
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.repeated_passages import without_repeated_passages
from ledgerline.llm.saved import saved
from ledgerline.llm.source_mix import mixed_documents

LEAST_LANGUAGE_SCORE = 0.3


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id, null included, is among ``ids``."""
    wanted = ids.select(F.col("doc_id").alias("_id"))
    return docs.join(wanted, docs["doc_id"].eqNullSafe(F.col("_id")), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without a letter go."""
    found = identify_languages(docs, learn_languages(docs))
    return _only(docs, found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of repeated rows."""
    kept = _only(docs, near_duplicate_groups(docs).where("kept"))
    return kept.withColumn("_copy", F.xxhash64("text")).dropDuplicates(["doc_id", "_copy"]).drop("_copy")


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share; those that were nothing else go."""
    cut = without_repeated_passages(docs).where("n_removed > 0")
    cut = cut.select(F.col("doc_id").alias("_id"), F.col("n_removed") < F.col("n_words"), "kept_text").toDF("_id", "_left", "_text")
    joined = docs.join(cut, docs["doc_id"] == cut["_id"], "left").where("_left IS NULL OR _left")
    changed = F.col("_id").isNotNull()
    return joined.withColumns(
        {
            "text": F.when(changed, F.col("_text")).otherwise(F.col("text")),
            "n_chars": F.when(changed, F.length("_text").cast("long")).otherwise(F.col("n_chars")),
        }
    ).drop("_id", "_left", "_text")


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _only(docs, found.where("NOT contaminated"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix, in order, with documents repeated as often as it takes them."""
    return mixed_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmarks", clean_of_benchmarks),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
