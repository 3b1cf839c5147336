"""Missing snapshots stop rule reports; old and replaced files reach the streams; offer batches never vanish."""

from __future__ import annotations

import dataclasses
import os
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from agentlend.operators.loans import MissingSnapshotError
from agentlend.operators.joins import left_join_keyed
from agentlend.plans import eligibility as el
from agentlend.plans.offers import offer_upsert
from agentlend.sources.jdbc import slice_bounds
from agentlend.sources.tables import BUREAU, LIMITS, TXNS, LoanBook, read_table, source_of
from agentlend.streaming.jobs import table_stream

AS_OF = date(2023, 10, 24)


def test_rule_reports_stop_without_a_snapshot(spark, sf0001):
    whole = LoanBook.read(spark, sf0001)
    book = dataclasses.replace(whole, snapshots=whole.snapshots.where(F.col("snapshot_date") != F.lit(AS_OF)))
    extract = read_table(spark, sf0001, BUREAU)
    for report in (
        lambda: el.eligibility_rule_flags(book, AS_OF),
        lambda: el.eligibility_funnel(book, extract, AS_OF),
        lambda: el.agent_screening_outcome(book, extract, AS_OF),
        lambda: el.branch_eligibility_summary(book, extract, AS_OF),
        lambda: el.eligibility_change(book, date(2023, 9, 30), AS_OF),
    ):
        with pytest.raises(MissingSnapshotError):
            report()


def test_stream_reads_files_much_older_than_the_newest(spark, scratch):
    folder = os.path.join(scratch, f"{TXNS}.parquet")
    for start, days_back in ((0, 0), (10, 10)):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        spark.range(start, start + 10).coalesce(1).write.mode("append").parquet(folder)
        for name in set(os.listdir(folder)) - before:
            at = os.path.getmtime(os.path.join(folder, name)) - days_back * 86400
            os.utime(os.path.join(folder, name), (at, at))
        writer = table_stream(spark, scratch, TXNS).writeStream.format("parquet").option("path", f"{scratch}/out")
        writer.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 20


def test_a_replaced_file_is_another_source(spark, sf0001, sf001, scratch):
    copy = os.path.join(scratch, f"{LIMITS}.parquet")
    shutil.copyfile(os.path.join(sf0001, f"{LIMITS}.parquet"), copy)
    first = source_of(spark, scratch, LIMITS)
    assert source_of(spark, scratch, LIMITS) == first
    shutil.copyfile(os.path.join(sf001, f"{LIMITS}.parquet"), copy)
    spark.catalog.refreshByPath(copy)
    assert source_of(spark, scratch, LIMITS) != first


def _offers(spark, name: str, at: datetime):
    schema = (
        "offer_id string, urn string, branch_code string, pre_approved string, product string, start_date string, end_date string, "
        "risk_score bigint, top_up_roi string, max_amount_approved double, min_amount_approved double, time_stamp string"
    )
    row = (f"{name}_1_{at:%Y%m}", name, "1", "Y", "BNPL", "2023-11-01", "2023-11-30", 1, "0", 20000.0, 15000.0, str(at))
    return spark.createDataFrame([row], schema)


def test_batches_of_one_second_and_older_runs_keep_every_offer(spark, scratch):
    runs = [("a", datetime(2023, 11, 10, 9)), ("b", datetime(2023, 11, 10, 9)), ("c", datetime(2023, 11, 5, 9))]
    for name, at in [*runs, runs[0]]:
        table = offer_upsert(spark, scratch, _offers(spark, name, at), at)
    assert sorted(r.urn for r in table.collect()) == ["a", "b", "c"]


def test_missing_keys_match_nothing_in_one_join(spark):
    left = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "id int, urn string")
    right = spark.createDataFrame([("x", 5), (None, 6)], "urn string, n int")
    joined = left_join_keyed(left, right, ["urn"], "urn")
    assert sorted((r.id, r.urn, r.n) for r in joined.collect() if r.n) == [(1, "x", 5)] and joined.count() == 3


def test_slice_bounds_of_numbers_and_dates():
    assert slice_bounds(3, 9) == (3, 10)
    assert slice_bounds(date(2023, 1, 1), date(2023, 2, 1)) == ("2023-01-01", "2023-02-01")
    assert slice_bounds(datetime(2023, 1, 1, 5), datetime(2023, 2, 1)) == ("2023-01-01 05:00:00", "2023-02-01 00:00:00")
