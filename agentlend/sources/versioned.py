"""Tables replaced by whole versions, for sinks that must survive restarts.

Plain Parquet cannot update rows in place, so a table that is "updated" (the
offers table after a merge, running stream totals, the feature checkpoint of
an as-of date) is kept as a series of immutable versions.  A version is
written to a folder of its own and becomes visible only when a row naming it
is appended to the table's commit list, after the data write has succeeded.
Readers take the newest committed version.  A writer that dies part-way
leaves an uncommitted folder that no reader looks at, and running the same
step again commits an equal version, so reruns neither lose nor repeat rows.
Nothing is ever deleted: old versions stay readable until an operator prunes
them.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "key string, version bigint, path string, committed_at timestamp"


def _commits(root: str) -> str:
    return f"{root}/commits"


def _safe(key: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]", "_", key) or "_"


def new_version_number() -> int:
    """A version number that grows with wall-clock time (microseconds)."""
    return time.time_ns() // 1000


def commit_version(df: DataFrame, root: str, key: str, version: int) -> str:
    """Write ``df`` as version ``version`` of ``key`` and then commit it."""
    spark = df.sparkSession
    path = f"{root}/data/{_safe(key)}/{version:020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    entry = spark.createDataFrame([(key, int(version), path, datetime.now())], COMMIT_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_commits(root))
    return path


def _commit_list(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(_commits(root))
    except AnalysisException:
        return None


def latest_path(spark: SparkSession, root: str, key: str, below: int | None = None) -> str | None:
    """Path of the newest committed version of ``key`` (optionally older than ``below``)."""
    commits = _commit_list(spark, root)
    if commits is None:
        return None
    commits = commits.where(F.col("key") == key)
    if below is not None:
        commits = commits.where(F.col("version") < below)
    row = commits.orderBy(F.col("version").desc(), F.col("committed_at").desc()).select("path").first()
    return None if row is None else row["path"]


def latest_paths(spark: SparkSession, root: str, key_prefix: str = "", below: int | None = None) -> dict[str, str]:
    """Newest committed path of every key starting with ``key_prefix`` (one small aggregate)."""
    commits = _commit_list(spark, root)
    if commits is None:
        return {}
    commits = commits.where(F.col("key").startswith(key_prefix))
    if below is not None:
        commits = commits.where(F.col("version") < below)
    newest = (
        commits.groupBy("key")
        .agg(F.max_by("path", F.struct("version", "committed_at")).alias("path"))
        .collect()
    )
    return {r["key"]: r["path"] for r in newest}


def read_latest(spark: SparkSession, root: str, key: str, below: int | None = None) -> DataFrame | None:
    path = latest_path(spark, root, key, below)
    return None if path is None else spark.read.parquet(path)


def read_every_version(spark: SparkSession, root: str, key: str, schema: str) -> DataFrame:
    """Union of one committed copy of every version of ``key`` (an append-only log)."""
    commits = _commit_list(spark, root)
    empty = spark.createDataFrame([], schema)
    if commits is None:
        return empty
    picked = (
        commits.where(F.col("key") == key)
        .groupBy("version")
        .agg(F.max_by("path", "committed_at").alias("path"))
        .select("path")
        .collect()
    )
    if not picked:
        return empty
    return spark.read.schema(schema).parquet(*[r["path"] for r in picked])


SLICE = "slice="


def commit_slice_updates(updates: DataFrame, root: str, keys: Sequence[str], slice_col: str, version: int) -> None:
    """Replace, in the slices ``updates`` touches, the rows of its keys by its rows; commit as ``version``.

    A table of running totals is split into slices by ``slice_col`` (a month,
    a snapshot date).  Only the touched slices are rewritten, from their newest
    version older than ``version`` plus the updates, in one write; the other
    slices keep their versions.  Replaying the same updates commits equal slices.
    """
    spark = updates.sparkSession
    updates = updates.persist()
    try:
        touched = {
            str(r["v"]): r["h"]
            for r in updates.select(F.col(slice_col).cast("string").alias("v"), F.xxhash64(slice_col).alias("h"))
            .distinct()
            .collect()
        }
        if not touched:
            return
        bases = [p for k, p in latest_paths(spark, root, SLICE, below=version).items() if k[len(SLICE):] in touched]
        merged = updates
        if bases:
            base = spark.read.schema(updates.schema).parquet(*bases)
            merged = base.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates)
        folder = f"{root}/data/slices/{version:020d}-{uuid.uuid4().hex[:8]}"
        merged.withColumn("_slice", F.xxhash64(slice_col)).write.partitionBy("_slice").parquet(folder)
        now = datetime.now()
        entries = [(f"{SLICE}{v}", int(version), f"{folder}/_slice={h}", now) for v, h in touched.items()]
        spark.createDataFrame(entries, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(_commits(root))
    finally:
        updates.unpersist()


def read_slices(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current sliced table: the newest committed version of every slice."""
    paths = latest_paths(spark, root, SLICE)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths.values())
