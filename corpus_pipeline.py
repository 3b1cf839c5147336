"""Turn a document table into packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept, as (spark, docs, folder), and returns a DataFrame.
``run`` stores each result in shared storage and hands the stored copy to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agentlend.llm.jobs import tokenizer_path
from agentlend.llm.mixing import mix
from agentlend.llm.near_dup import without_near_duplicates
from agentlend.llm.packing import packed
from agentlend.llm.pii import redact
from agentlend.llm.quality_rules import quality_filter
from agentlend.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_filter(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates."""
    return without_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop or repeat documents so that sources meet their target weights."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences."""
    return packed(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
