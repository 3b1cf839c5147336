"""Structured Streaming jobs over the sales feed, loan snapshots, bureau extract and approved limits.

Every job reads its table as a file stream, keeps its progress in a
checkpoint location, and writes to a sink that a restart can neither lose nor
double: the streaming file sink (its commit log lists exactly the files of
finished batches) for appends, and a versioned table (one committed version
per micro-batch, see ``agentlend.sources.versioned``) for totals that are
updated in place; totals with a natural slice (month, snapshot date) rewrite
only the slices a micro-batch touches.  Stateful aggregation and de-duplication keep their state in
the state store; set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider on a cluster so that state lives off the JVM heap.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agentlend.functions.columns import is_live_status
from agentlend.operators import bureau as bu
from agentlend.operators.offers import offer_records
from agentlend.policy import DEFAULT_OFFER_DATE, OfferTerms
from agentlend.sources import versioned
from agentlend.sources.tables import BUREAU, LIMITS, SNAPSHOTS, TXNS, source_of, table_path
from agentlend.sources.workspace import stream_checkpoint, table_location

TOTALS = "totals"
QUARANTINE = "quarantine"
STREAM_RUN_TS = datetime(2023, 11, 2, 10, 15, 30)
# Files per micro-batch: a backlog is worked off in bounded batches (about 128 GB at 128 MB per file).
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<folder>/<name>.parquet`` as a file stream with the table's own schema.

    A table stored as a single file is streamed from its folder with a file
    name filter; a table stored as a folder of files is streamed directly.
    """
    path = table_path(folder, name)
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    # By default files a week older than the newest one seen would be skipped.
    reader = spark.readStream.schema(batch.schema).option("maxFileAge", "36500d")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _run(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


# ---------------------------------------------------------------- running totals (versioned sinks)


def monthly_gtv_totals(txns: DataFrame) -> DataFrame:
    """Per (user_key, year_date): total sales and row count, every row counted, late rows included."""
    return txns.groupBy("user_key", "year_date").agg(
        F.sum("itd_amount").alias("gtv"), F.count(F.lit(1)).alias("rows")
    )


def live_counts_by_snapshot(snapshots: DataFrame) -> DataFrame:
    """Per (snapshot_date, urn): live loan rows."""
    return (
        snapshots.where(F.col("urn").isNotNull() & is_live_status("account_status"))
        .groupBy("snapshot_date", "urn")
        .agg(F.count(F.lit(1)).alias("live_accounts"))
    )


def start_versioned_totals(
    totals: DataFrame,
    table_root: str,
    checkpoint: str,
    keys: list[str],
    slice_col: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a table sliced by ``slice_col``.

    Each micro-batch carries only the groups whose totals changed; they replace
    their old rows in the slices they touch (usually the current month and the
    one late postings reach), so a trigger rewrites those slices only.  The
    version is the batch id, so a batch replayed after a restart commits equal
    slices instead of adding to them.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        versioned.commit_slice_updates(batch, table_root, keys, slice_col, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(commit).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def read_totals(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    """The current running totals."""
    return versioned.read_slices(spark, table_root, schema)


def start_monthly_gtv(stream: DataFrame, table_root: str, checkpoint: str, trigger_once: bool = True):
    """Per-agent monthly sales totals from a sales stream, sliced by month label."""
    return start_versioned_totals(
        monthly_gtv_totals(stream), table_root, checkpoint, ["user_key", "year_date"], "year_date", trigger_once
    )


def start_live_counts(stream: DataFrame, table_root: str, checkpoint: str, trigger_once: bool = True):
    """Live loan counts per snapshot and customer from a snapshot stream, sliced by snapshot date."""
    return start_versioned_totals(
        live_counts_by_snapshot(stream), table_root, checkpoint, ["snapshot_date", "urn"], "snapshot_date", trigger_once
    )


GTV_TOTALS_SCHEMA = "user_key bigint, year_date string, gtv decimal(28,2), rows bigint"
LIVE_COUNTS_SCHEMA = "snapshot_date date, urn string, live_accounts bigint"


def gtv_stream_monthly_job(spark: SparkSession, tables: str) -> DataFrame:
    """Streams the sales feed into per-agent monthly totals kept in a versioned table."""
    source = source_of(spark, tables, TXNS)
    root = table_location(spark, "gtv_monthly_totals", source)
    stream = table_stream(spark, tables, TXNS, FILES_PER_BATCH)
    q = start_monthly_gtv(stream, root, stream_checkpoint(spark, "gtv_monthly", source))
    q.awaitTermination()
    return read_totals(spark, root, GTV_TOTALS_SCHEMA)


def snapshot_stream_live_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Streams loan snapshots into live counts per snapshot and customer."""
    source = source_of(spark, tables, SNAPSHOTS)
    root = table_location(spark, "snapshot_live_counts", source)
    stream = table_stream(spark, tables, SNAPSHOTS, FILES_PER_BATCH)
    q = start_live_counts(stream, root, stream_checkpoint(spark, "snapshot_live_counts", source))
    q.awaitTermination()
    return read_totals(spark, root, LIVE_COUNTS_SCHEMA)


# ---------------------------------------------------------------- bureau totals with a quarantine


SUMMARY_SCHEMA = (
    "applicant_id string, writeoff_before_2y decimal(28,2), writeoff_last_2y decimal(28,2), "
    "overdue_amt decimal(28,2), instalment_amt decimal(28,2), outstanding_amt decimal(28,2), "
    "total_writeoff decimal(29,2)"
)
QUARANTINE_SCHEMA = ", ".join(f"{c} string" for c in bu.BUREAU_FIELDS.values())


def merge_bureau_totals(previous: DataFrame | None, clean_batch: DataFrame) -> DataFrame:
    """Add a batch's per-applicant sums to the running totals (sums of sums; 0 stays 0)."""
    partial = bu.bureau_summary(clean_batch).drop("total_writeoff")
    if previous is not None:
        partial = partial.unionByName(previous.drop("total_writeoff"))
    merged = partial.groupBy("applicant_id").agg(*[F.sum(c).cast("decimal(28,2)").alias(c) for c in bu.AMOUNT_FIELDS])
    return merged.withColumn("total_writeoff", F.col("writeoff_before_2y") + F.col("writeoff_last_2y"))


def start_bureau_rollup(stream: DataFrame, table_root: str, checkpoint: str, trigger_once: bool = True):
    """Keep per-applicant bureau totals current; unreadable rows go to the quarantine log.

    Each micro-batch commits, under its batch id, the quarantined rows of the
    batch and the totals of (latest totals older than this batch) + (this
    batch), so a replayed batch recommits the same content.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            clean, quarantine = bu.bureau_ingest(batch)
            versioned.commit_version(quarantine, table_root, QUARANTINE, batch_id)
            previous = versioned.read_latest(batch.sparkSession, table_root, TOTALS, below=batch_id)
            versioned.commit_version(merge_bureau_totals(previous, clean), table_root, TOTALS, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def read_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    return versioned.read_every_version(spark, table_root, QUARANTINE, QUARANTINE_SCHEMA)


def bureau_stream_rollup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Streams the bureau extract into per-applicant totals, quarantining unreadable rows."""
    source = source_of(spark, tables, BUREAU)
    root = table_location(spark, "bureau_totals", source)
    stream = table_stream(spark, tables, BUREAU, FILES_PER_BATCH)
    q = start_bureau_rollup(stream, root, stream_checkpoint(spark, "bureau_totals", source))
    q.awaitTermination()
    df = versioned.read_latest(spark, root, TOTALS)
    return spark.createDataFrame([], SUMMARY_SCHEMA) if df is None else df


# ---------------------------------------------------------------- appends (streaming file sink)


def start_append(stream: DataFrame, sink: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, trigger_once)


def dedup_txn_stream(txns: DataFrame) -> DataFrame:
    """Drop re-sent transactions, however late the copy arrives (ids are kept in state)."""
    return txns.dropDuplicates(["txn_id"])


def txn_stream_dedup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Streams the sales feed into a clean table with each transaction once."""
    source = source_of(spark, tables, TXNS)
    sink = table_location(spark, "clean_txns", source)
    stream = dedup_txn_stream(table_stream(spark, tables, TXNS, FILES_PER_BATCH))
    q = start_append(stream, sink, stream_checkpoint(spark, "clean_txns", source))
    q.awaitTermination()
    return spark.read.parquet(sink)


def offer_stream(
    limits: DataFrame, offer_date: date, run_ts: datetime, terms: OfferTerms = OfferTerms()
) -> DataFrame:
    """Offer records for streamed approved-limit rows, one per input row."""
    return offer_records(limits, offer_date, run_ts, terms)


def offer_stream_publish_job(spark: SparkSession, tables: str) -> DataFrame:
    """Streams approved limits into offer records appended exactly once."""
    source = source_of(spark, tables, LIMITS)
    sink = table_location(spark, "streamed_offers", source)
    stream = offer_stream(table_stream(spark, tables, LIMITS, FILES_PER_BATCH), DEFAULT_OFFER_DATE, STREAM_RUN_TS)
    q = start_append(stream, sink, stream_checkpoint(spark, "streamed_offers", source))
    q.awaitTermination()
    return spark.read.parquet(sink)
