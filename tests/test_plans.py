"""Physical plans: no Python evaluation, no cartesian products, snapshot filters reach the scan."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from datetime import date

import pytest

from agentlend.operators.features import agent_features, features_by_date
from agentlend.operators.loans import dpd_bucket_migration
from agentlend.sources.tables import LoanBook

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.fixture(scope="module")
def loan_book(spark, sf001):
    return LoanBook.read(spark, sf001)


@pytest.mark.parametrize("dates", [[date(2023, 10, 24)], [date(2023, 8, 31), date(2023, 9, 30), date(2023, 10, 24)]])
def test_feature_plan_is_native_and_pushes_snapshot_dates(loan_book, dates):
    text = plan_text(features_by_date(loan_book, dates), "formatted")
    assert not any(b in text for b in BANNED)
    assert "PushedFilters: [In(snapshot_date" in text
    for table in ("field_agents", "agent_txns", "loan_snapshots", "loan_accounts", "writeoff_records", "otr_loans", "dls_entries"):
        assert f"{table}.parquet" in text


def test_feature_plan_shuffles_sales_by_agent_and_loans_by_customer(loan_book):
    text = plan_text(agent_features(loan_book, date(2023, 10, 24)))
    assert "Exchange hashpartitioning(user_key" in text
    assert "Exchange hashpartitioning(urn" in text
    assert "partial_sum" in text


def test_roll_rate_plan_reuses_one_account_partitioning(loan_book):
    text = plan_text(dpd_bucket_migration(loan_book.snapshots))
    assert text.count("Exchange hashpartitioning(account_no") == 1
    assert not any(b in text for b in BANNED)


def test_date_partitioned_snapshots_give_the_same_features_and_prune(spark, sf001, scratch):
    from agentlend.sources.tables import ALL_TABLES, SNAPSHOTS, read_table
    from helpers import rows_of

    for name in ALL_TABLES:
        df = read_table(spark, sf001, name)
        writer = df.write.partitionBy("snapshot_date") if name == SNAPSHOTS else df.write
        writer.parquet(f"{scratch}/{name}.parquet")
    flat = LoanBook.read(spark, sf001)
    parted = LoanBook.read(spark, scratch)
    assert dict(parted.snapshots.dtypes)["snapshot_date"] == "date"
    d = date(2023, 10, 24)
    assert rows_of(agent_features(parted, d).collect()) == rows_of(agent_features(flat, d).collect())
    text = plan_text(agent_features(parted, d), "formatted")
    pruned = [line for line in text.splitlines() if line.startswith("PartitionFilters: [snapshot_date")]
    assert pruned and all("IN (2023-08-31,2023-09-30,2023-10-24)" in line for line in pruned)
