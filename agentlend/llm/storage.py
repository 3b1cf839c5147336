"""Intermediate tables in the storage that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from agentlend.sources.workspace import output_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own under the session's shared output location."""
    return f"{output_root(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table and return a frame that reads it.

    Later steps then read files that outlive any executor, instead of computing ``df`` again.
    The folder may be removed once the results that read it have been saved.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
