"""Sources and sinks: delimited extracts, hand-off lists, checkpoints, versioned tables, merged offers."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from agentlend.operators import bureau as bu
from agentlend.operators.loans import dpd_bucket_migration
from agentlend.operators.offers import offer_records
from agentlend.plans.offers import offer_upsert
from agentlend.sources import versioned
from agentlend.sources.files import (
    MissingColumnsError,
    delimited_scan,
    handoff_scan,
    load_feature_checkpoint,
    save_feature_checkpoint,
)

from builders import LIMITS, OFFERS, SCREENING
from helpers import rows_of

DELIVERED_HEADERS = {
    "REFERENCE_NO": "reference_no",
    "WOF_Amt_Before_2Years": "wof_amt_before_2years",
    "WOF_Amt_InLast_2Years": "wof_amt_inlast_2years",
    "Overdue_Amt_Non_CLSDLoans": "overdue_amt_non_clsdloans",
    "Monthly_EMI_AMT_Non_CLSDLoans": "monthly_emi_amt_non_clsdloans",
    "Oustanding_AMT_Non_CLSDLoans": "oustanding_amt_non_clsdloans",
}


def _write(path: str, text: str) -> str:
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_delimited_extract_binds_by_header_name(spark, scratch):
    # Made-up extract: shuffled columns, an unused column, a leading-zero reference.
    path = _write(
        os.path.join(scratch, "extract.csv"),
        "Oustanding_AMT_Non_CLSDLoans|UNUSED|WOF_Amt_InLast_2Years|REFERENCE_NO|Overdue_Amt_Non_CLSDLoans|"
        "WOF_Amt_Before_2Years|Monthly_EMI_AMT_Non_CLSDLoans\n"
        "1000.50|x|0|0079|NA|12.25|300\n"
        "500|y|0|0079|0.40||200\n",
    )
    raw = delimited_scan(spark, path, DELIVERED_HEADERS)
    clean, quarantine = bu.bureau_ingest(raw)
    s = bu.bureau_summary(clean).collect()
    assert len(s) == 1 and s[0]["applicant_id"] == "0079"
    assert float(s[0]["outstanding_amt"]) == 1500.5
    assert float(s[0]["writeoff_before_2y"]) == 12.25
    assert float(s[0]["overdue_amt"]) == 0.4
    assert quarantine.count() == 0


def test_delimited_extract_missing_header_fails(spark, scratch):
    path = _write(os.path.join(scratch, "bad.csv"), "REFERENCE_NO|WOF_Amt_Before_2Years\n1|2\n")
    with pytest.raises(MissingColumnsError):
        delimited_scan(spark, path, DELIVERED_HEADERS)


def test_handoff_csv_keeps_leading_zeros(spark, scratch):
    path = _write(
        os.path.join(scratch, "handoff.csv"),
        "urn,mobile_number,branch_code,risk_grade,sanctioned_amount,maturity_date\n"
        "0012,0900000001,7,Low Risk,1000.5,2025-01-31\n",
    )
    df = handoff_scan(spark, path, "csv", schema=SCREENING)
    r = df.first()
    assert (r["urn"], r["mobile_number"], r["sanctioned_amount"], r["maturity_date"]) == (
        "0012",
        "0900000001",
        1000.5,
        date(2025, 1, 31),
    )


def test_handoff_numeric_identifiers_never_get_a_fraction(spark, scratch):
    path = os.path.join(scratch, "typed")
    spark.createDataFrame([(12.0, 9000000001.0, "7")], "urn double, mobile_number double, branch_code string").write.parquet(path)
    r = handoff_scan(spark, path).first()
    assert (r["urn"], r["mobile_number"]) == ("12", "9000000001")


def test_handoff_missing_identifier_fails(spark, scratch):
    path = _write(os.path.join(scratch, "nourn.csv"), "mobile_number,branch_code\n1,2\n")
    with pytest.raises(MissingColumnsError):
        handoff_scan(spark, path, "csv")


def test_feature_checkpoint_round_trip_and_supersede(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, "x")], "user_key bigint, urn string")
    root = os.path.join(scratch, "ckpt")
    save_feature_checkpoint(df, root, date(2023, 10, 24))
    back = load_feature_checkpoint(spark, root, date(2023, 10, 24))
    assert back.schema == df.schema and rows_of(back.collect()) == rows_of(df.collect())
    save_feature_checkpoint(df.where("user_key = 2"), root, date(2023, 10, 24))
    assert load_feature_checkpoint(spark, root, date(2023, 10, 24)).count() == 1


def test_uncommitted_version_is_invisible(spark, scratch):
    root = os.path.join(scratch, "vt")
    versioned.commit_version(spark.range(3), root, "k", 1)
    # A writer that died after writing data but before committing leaves a folder behind.
    spark.range(100).write.parquet(f"{root}/data/k/00000000000000000002-dead")
    assert versioned.read_latest(spark, root, "k").count() == 3


def _batch(spark, rows):
    return offer_records(spark.createDataFrame(rows, LIMITS), date(2023, 10, 31), datetime(2023, 11, 2, 10, 15, 30))


def test_offer_upsert_is_idempotent_and_keeps_one_row_per_id(spark, scratch):
    seed = spark.createDataFrame(
        [
            ("A_1_202311", "A", "1", "Y", "BNPL", "2023-10-01", "2023-10-31", 0, "17", 10.0, 5.0, "2023-11-01 09:00:00"),
            ("A_1_202311", "A", "1", "Y", "BNPL", "2023-10-01", "2023-10-31", 0, "17", 11.0, 5.0, "2023-11-01 09:05:00"),
            ("B_1_202310", "B", "1", "Y", "BNPL", "2023-09-01", "2023-09-30", 0, "17", 20.0, 5.0, "2023-10-02 09:00:00"),
            ("B_1_202310", "B", "1", "Y", "BNPL", "2023-09-01", "2023-09-30", 0, "17", 20.0, 5.0, "2023-10-02 09:00:00"),
            (None, None, "1", "Y", "BNPL", "2023-09-01", "2023-09-30", 0, "17", 1.0, 1.0, "2023-10-02 09:00:00"),
        ],
        OFFERS,
    )
    batch = _batch(spark, [("A", "1", 30.0, 15000.0), ("A", "1", 40.0, 15000.0), ("C", "1", 50.0, 15000.0), (None, "1", 1.0, 1.0)])
    root = os.path.join(scratch, "offers")
    first = rows_of(offer_upsert(spark, root, batch, datetime(2023, 11, 2, 10, 15, 30), seed=seed).collect())
    ids = [r[0] for r in first]
    assert ids.count("A_1_202311") == 1 and ids.count("C_1_202311") == 1
    assert ids.count("B_1_202310") == 2 and ids.count(None) == 1
    assert [r for r in first if r[0] == "A_1_202311"][0][9] == 40.0
    # A stop part-way through a rerun leaves an uncommitted version behind; the rerun still gives the same table.
    spark.range(1).write.parquet(f"{root}/data/offers/00000000020231102101530-partial")
    again = rows_of(offer_upsert(spark, root, batch, datetime(2023, 11, 2, 10, 15, 30), seed=seed).collect())
    assert again == first


def test_month_sliced_offers_table_equals_a_whole_table_merge(spark, sf001, scratch):
    from agentlend.operators.offers import merge_offers
    from agentlend.sources.tables import LIMITS as LIMITS_TABLE, OFFERS as OFFERS_TABLE, read_table

    seed = read_table(spark, sf001, OFFERS_TABLE)
    limits = read_table(spark, sf001, LIMITS_TABLE)
    runs = [datetime(2023, 11, 2, 10, 15, 30), datetime(2023, 12, 2, 9, 0, 0)]
    root = os.path.join(scratch, "offers")
    whole = seed.withColumn("risk_score", seed["risk_score"].cast("bigint"))
    for ts in runs:
        batch = offer_records(limits, date(2023, 10, 31), ts)
        got = offer_upsert(spark, root, batch, ts, seed=seed)
        whole = merge_offers(whole, batch)
        assert rows_of(got.collect()) == rows_of(whole.collect())


def test_a_folder_whose_files_order_fields_differently_stops_the_read(spark, scratch):
    for name, text in (("a", "x|y\n1|2\n"), ("b", "y|x\n4|3\n")):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(text)
    fields = {"x": "x", "y": "y"}
    with pytest.raises(Exception, match="(?i)header"):
        delimited_scan(spark, scratch, fields).collect()
    parts = [delimited_scan(spark, f"{scratch}/{name}.csv", fields) for name in "ab"]
    assert sorted(map(tuple, parts[0].unionByName(parts[1]).collect())) == [("1", "2"), ("3", "4")]


def test_snapshot_rows_without_a_date_do_not_stop_the_migration_matrix(spark):
    days = [date(2023, 8, 31), None, date(2023, 9, 30)]
    rows = [(day, "A1", 0 if i < 2 else 40) for i, day in enumerate(days)]
    got = dpd_bucket_migration(spark.createDataFrame(rows, "snapshot_date date, account_no string, overdue_days bigint")).collect()
    assert [tuple(r) for r in got] == [(days[0], "current", "31-60", 1, 1.0)]
