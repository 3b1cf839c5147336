"""Corpus jobs over a folder of tables: each reads ``<table>.parquet`` there and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlend.llm import exact_dedup, main_text, mixing, near_dup, neighbours, packing, phrases, pii, quality_model, quality_rules, secret_scan, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level byte-pair vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, repeated payloads once, and list every record read back."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return pii.pii_report(_table(spark, folder, "documents"))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(_table(spark, folder, "pages"))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with who else holds them."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mixing.mixing_report(_table(spark, folder, "documents"))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score of every document."""
    return quality_model.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens."""
    return packing.packed(_table(spark, folder, "documents"), tokenizer_path())


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, by pairs of words."""
    return near_dup.near_duplicates(_table(spark, folder, "documents"), size=2)


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the rules' verdict for every document."""
    return quality_rules.quality_report(_table(spark, folder, "documents"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays of all with the same text, for every document.

    Ids are given in order of arrival, so the lower half of their range counts as already indexed.
    """
    docs = _table(spark, folder, "documents")
    least, most = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return exact_dedup.exact_duplicates(docs, F.col("doc_id") <= ((least or 0) + (most or 0)) // 2)


def phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.phrases(_table(spark, folder, "documents"))
