"""Streaming jobs: final results equal the batch results, across restarts and any batching."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime

from pyspark.sql import functions as F

from agentlend.operators import bureau as bu
from agentlend.operators.offers import offer_records
from agentlend.operators.sales import txn_dedup
from agentlend.sources import versioned
from agentlend.streaming import jobs as st

from helpers import rows_of


def _split(spark, df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files and return their paths in a fixed order."""
    staging = f"{folder}/staging"
    df.repartition(parts).write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def _feed(files: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(source, os.path.basename(f)))


def _stream(spark, source: str, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)


def test_monthly_totals_survive_a_restart(spark, sf0001, scratch):
    txns = spark.read.parquet(f"{sf0001}/agent_txns.parquet")
    files = _split(spark, txns, scratch, 5)
    source, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    _feed(files[:2], source)
    st.start_monthly_gtv(_stream(spark, source, txns.schema), table, ckpt).awaitTermination()
    _feed(files[2:], source)
    st.start_monthly_gtv(_stream(spark, source, txns.schema), table, ckpt).awaitTermination()
    got = st.read_totals(spark, table, st.GTV_TOTALS_SCHEMA)
    assert rows_of(got.collect()) == rows_of(st.monthly_gtv_totals(txns).collect())


def test_dedup_stream_drops_late_copies(spark, sf0001, scratch):
    txns = spark.read.parquet(f"{sf0001}/agent_txns.parquet")
    files = _split(spark, txns, scratch, 4)
    late_copy = f"{scratch}/late"
    txns.limit(20).write.parquet(late_copy)
    source, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    _feed(files[:3], source)
    st.start_append(st.dedup_txn_stream(_stream(spark, source, txns.schema)), sink, ckpt).awaitTermination()
    _feed(files[3:], source)
    _feed([os.path.join(late_copy, f) for f in os.listdir(late_copy) if f.endswith(".parquet")], source)
    st.start_append(st.dedup_txn_stream(_stream(spark, source, txns.schema)), sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == got.select("txn_id").distinct().count()
    assert rows_of(got.collect()) == rows_of(txn_dedup(txns).collect())


def test_live_counts_stream_equals_batch(spark, sf0001, scratch):
    snaps = spark.read.parquet(f"{sf0001}/loan_snapshots.parquet")
    files = _split(spark, snaps, scratch, 3)
    source, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    _feed(files, source)
    st.start_live_counts(_stream(spark, source, snaps.schema), table, ckpt).awaitTermination()
    got = st.read_totals(spark, table, st.LIVE_COUNTS_SCHEMA)
    assert rows_of(got.collect()) == rows_of(st.live_counts_by_snapshot(snaps).collect())


def test_bureau_rollup_stream_with_quarantine(spark, sf0001, scratch):
    extract = spark.read.parquet(f"{sf0001}/bureau_records.parquet")
    # One made-up unreadable row, which must be set aside rather than counted.
    bad = extract.limit(1).withColumn("overdue_amt_non_clsdloans", F.lit("12,50"))
    files = _split(spark, extract, scratch, 4)
    bad_dir = f"{scratch}/bad"
    bad.write.parquet(bad_dir)
    source, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    _feed(files[:2] + [os.path.join(bad_dir, f) for f in os.listdir(bad_dir) if f.endswith(".parquet")], source)
    st.start_bureau_rollup(_stream(spark, source, extract.schema), table, ckpt).awaitTermination()
    _feed(files[2:], source)
    st.start_bureau_rollup(_stream(spark, source, extract.schema), table, ckpt).awaitTermination()
    clean, _ = bu.bureau_ingest(extract)
    want = bu.bureau_summary(clean)
    got = versioned.read_latest(spark, table, st.TOTALS)
    assert rows_of(got.collect()) == rows_of(want.collect())
    assert [r["overdue_amt"] for r in st.read_quarantine(spark, table).collect()] == ["12,50"]


def test_offer_stream_publishes_each_row_once(spark, sf0001, scratch):
    limits = spark.read.parquet(f"{sf0001}/approved_limits.parquet")
    files = _split(spark, limits, scratch, 3)
    source, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    run_ts = datetime(2023, 11, 2, 10, 15, 30)
    for chunk in (files[:1], files[1:]):
        _feed(chunk, source)
        stream = st.offer_stream(_stream(spark, source, limits.schema), date(2023, 10, 31), run_ts)
        st.start_append(stream, sink, ckpt).awaitTermination()
    want = offer_records(limits, date(2023, 10, 31), run_ts)
    assert rows_of(spark.read.parquet(sink).collect()) == rows_of(want.collect())


def test_registered_stream_job_rerun_is_stable(spark, sf0001):
    first = rows_of(st.gtv_stream_monthly_job(spark, sf0001).collect())
    again = rows_of(st.gtv_stream_monthly_job(spark, sf0001).collect())
    assert first == again


def test_replayed_slice_update_commits_the_same_totals(spark, scratch):
    rows = [(1, "Oct-23", 5), (2, "Oct-23", 7), (1, "Sep-23", 1)]
    schema = "user_key bigint, year_date string, n bigint"
    root = f"{scratch}/t"
    versioned.commit_slice_updates(spark.createDataFrame(rows, schema), root, ["user_key", "year_date"], "year_date", 0)
    update = spark.createDataFrame([(1, "Oct-23", 9)], schema)
    for _ in range(2):
        versioned.commit_slice_updates(update, root, ["user_key", "year_date"], "year_date", 1)
    got = rows_of(versioned.read_slices(spark, root, schema).collect())
    assert got == rows_of([(1, "Oct-23", 9), (2, "Oct-23", 7), (1, "Sep-23", 1)])


def test_table_stream_reads_a_table_stored_as_a_folder(spark, sf0001, scratch):
    txns = spark.read.parquet(f"{sf0001}/agent_txns.parquet")
    txns.repartition(3).write.parquet(f"{scratch}/agent_txns.parquet")
    stream = st.table_stream(spark, scratch, "agent_txns", max_files_per_trigger=1)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    st.start_append(stream, sink, ckpt).awaitTermination()
    assert rows_of(spark.read.parquet(sink).collect()) == rows_of(txns.collect())
