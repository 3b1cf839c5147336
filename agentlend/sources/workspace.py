"""Where jobs keep what they write.

Jobs write review copies, checkpoints, stream state and published tables.  The
locations come from the session, never from a machine-local temporary folder:

* the output root is ``spark.agentlend.output.dir`` when set, else a folder under the
  shared checkpoint directory the cluster names (``spark.checkpoint.dir``), else
  one under the session's warehouse directory (``spark.sql.warehouse.dir``); it
  holds review copies, published tables and stream sinks;
* ``spark.sql.streaming.checkpointLocation`` when set, else a folder under the
  output root, holds streaming progress;
* lineage is cut with ``DataFrame.checkpoint()`` when a checkpoint directory is
  set, else by writing the frame as a table under the run folder and reading it
  back.

Every run writes into a fresh folder of its own, so a job never removes or
rewrites output made by another run.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.agentlend.output.dir"
# Layout of the tables and stream progress kept across runs; a change of layout starts afresh.
LAYOUT = "v1"


def _context(spark: SparkSession):
    """The session's SparkContext, or None on a Spark Connect session, which has none."""
    try:
        return spark.sparkContext
    except PySparkNotImplementedError:
        return None


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    sc = _context(spark)
    return (sc.getConf().get(key, None) or None) if sc is not None else None


def checkpoint_base(spark: SparkSession) -> str | None:
    """The shared checkpoint directory the session names, without the per-application folder."""
    base = _conf(spark, "spark.checkpoint.dir")
    if base:
        return base.rstrip("/")
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    return current.rstrip("/").rsplit("/", 1)[0] if current else None


def output_root(spark: SparkSession) -> str:
    """Shared folder for the library's tables and review copies."""
    root = _conf(spark, OUTPUT_DIR_CONF)
    if root is None:
        base = checkpoint_base(spark) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{base}/agentlend"
    return root.rstrip("/")


def source_tag(path: str) -> str:
    """Short stable name for an input location, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing else ever writes there."""
    stamp = datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/review/{job}/run={stamp}-{uuid.uuid4().hex[:8]}"


def table_location(spark: SparkSession, table: str, source: str | None = None) -> str:
    """Stable location of a table the library maintains across runs."""
    base = f"{output_root(spark)}/tables/{LAYOUT}/{table}"
    return base if source is None else f"{base}/src={source_tag(source)}"


def stream_checkpoint(spark: SparkSession, job: str, source: str) -> str:
    """Stable streaming progress folder for ``job`` reading ``source``."""
    base = _conf(spark, "spark.sql.streaming.checkpointLocation")
    if base is None:
        base = f"{output_root(spark)}/stream_checkpoints"
    return f"{base.rstrip('/')}/{LAYOUT}/{job}/src={source_tag(source)}"


def cut_lineage(df: DataFrame, scratch: str) -> DataFrame:
    """Materialise ``df`` and return a frame reading the stored copy.

    Uses the cluster's checkpoint directory when one is named; otherwise writes
    a table into ``scratch`` (a folder of the current run) and reads it back.
    """
    spark = df.sparkSession
    sc = _context(spark)
    checkpoint_dir = sc.getCheckpointDir() if sc is not None else _conf(spark, "spark.checkpoint.dir")
    if checkpoint_dir:
        return df.checkpoint(eager=True)
    path = f"{scratch}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
