"""Left joins on keys that are often missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _spread_key(left: DataFrame, key: str) -> Column:
    """The text key, or where it is NULL a value that matches nothing and differs from row to row.

    A hash join would send all NULL keys to one task; these values spread over all of them.
    """
    return F.coalesce(F.col(key), F.concat(F.lit("\0"), F.xxhash64(*left.columns).cast("string")))


def left_join_keyed(left: DataFrame, right: DataFrame, on: Sequence[str], null_key: str) -> DataFrame:
    """Left join on ``on``; rows whose text column ``null_key`` is NULL match nothing."""
    marked = left.withColumn("_match", _spread_key(left, null_key))
    other = right.withColumnRenamed(null_key, "_match")
    return marked.join(other, ["_match" if c == null_key else c for c in on], "left").drop("_match")


def left_join_on_columns(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join ``left_key = right_key`` on text columns (both kept); NULL left keys match nothing."""
    return left.join(right, _spread_key(left, left_key) == F.col(right_key), "left")
