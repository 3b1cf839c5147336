"""Boundary cases of the screening rules, each with a hand-computed answer."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from agentlend.functions import periods
from agentlend.operators import bureau as bu
from agentlend.operators.features import agent_features
from agentlend.operators.loans import MissingSnapshotError, live_account_count
from agentlend.operators.offers import limit_bounds, offer_records
from agentlend.operators.pricing import topup_quote
from agentlend.operators.roster import agent_roster, agent_vintage
from agentlend.operators.rules import eligibility_filter, with_rule_flags
from agentlend.plans.bureau import bureau_screening_run
from agentlend.plans.eligibility import eligibility_run
from agentlend.plans.offers import offer_publish_run

from builders import (
    AGENTS,
    AS_OF,
    BUREAU,
    LIMITS,
    SCREENING,
    agent,
    book,
    bureau_row,
    filler_snapshots,
    sale,
    snap,
)


def _by_key(df, key="user_key"):
    return {r[key]: r for r in df.collect()}


def test_roster_key_floor_and_inclusive_dates(spark):
    agents = spark.createDataFrame(
        [
            agent(3035),
            agent(3036),
            agent(4001, datetime(2021, 3, 31, 12, 0)),
            agent(4002, datetime(2021, 4, 1, 0, 0)),
            agent(4003, datetime(2023, 10, 24, 23, 59, 59)),
            agent(4004, datetime(2023, 10, 25, 0, 0)),
            agent(4005, None),
        ],
        AGENTS,
    )
    keys = set(_by_key(agent_roster(agents, AS_OF)))
    assert keys == {3036, 4002, 4003}


@pytest.mark.parametrize(
    "days,bucket,six",
    [(91, "< 3 Months", "No"), (92, ">=3 Month", "No"), (182, ">=3 Month", "No"), (183, ">=3 Month", "Yes")],
)
def test_vintage_month_is_30_44_days(spark, days, bucket, six):
    onboard = datetime.combine(AS_OF - timedelta(days=days), datetime.min.time())
    agents = spark.createDataFrame([agent(5000, onboard)], AGENTS)
    row = agent_vintage(agents, AS_OF).first()
    assert (row["vintage_days"], row["vintage_bucket"], row["vintage_6m"]) == (days, bucket, six)


def test_period_helpers():
    assert periods.month_labels_for(date(2023, 10, 24)) == ["Oct-23", "Sep-23", "Aug-23"]
    assert [periods.end_label_of(d) for d in periods.period_ends(date(2023, 10, 24))] == [
        "24Oct2023",
        "30Sep2023",
        "31Aug2023",
    ]
    assert periods.period_ends(date(2024, 3, 31)) == [date(2024, 3, 31), date(2024, 2, 29), date(2024, 1, 31)]
    assert periods.period_ends(date(2024, 1, 1)) == [date(2024, 1, 1), date(2023, 12, 31), date(2023, 11, 30)]
    assert periods.month_labels_for(date(2024, 1, 1)) == ["Jan-24", "Dec-23", "Nov-23"]


def test_period_columns_match_helpers(spark):
    dates = [date(2023, 10, 24), date(2024, 3, 31), date(2024, 1, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "d date").select("d", F.inline(periods.period_rows(F.col("d"))))
    for r in df.collect():
        assert r["period_end"] == periods.period_ends(r["d"])[r["offset"]]
        assert r["period_start"] == periods.period_starts(r["d"])[r["offset"]]
        assert r["month_label"] == periods.month_labels_for(r["d"])[r["offset"]]
        assert r["end_label"] == periods.end_label_of(r["period_end"])


def test_label_month_start_reads_20yy(spark):
    df = spark.createDataFrame([("Oct-98",), ("Jan-21",), ("bad",)], "l string")
    got = [r[0] for r in df.select(periods.label_month_start(F.col("l"))).collect()]
    assert got == [date(2098, 10, 1), date(2021, 1, 1), None]


def test_sales_average_threshold_and_zero_versus_null(spark):
    b = book(
        spark,
        agents=[agent(3100, urn="U1"), agent(3101, urn="U2"), agent(3102, urn="U3"), agent(3103, urn="U4")],
        txns=[sale(3100, "Oct-23", "75000.00"), sale(3101, "Sep-23", "74999.99"), sale(3102, "Jan-22", "90000")],
    )
    rows = _by_key(agent_features(b, AS_OF))
    assert rows[3100]["gtv_ok"] == "Yes" and rows[3100]["gtv_avg"] == 25000.0
    assert rows[3101]["gtv_ok"] == "No"
    assert (rows[3102]["gtv_m0"], rows[3102]["gtv_m1"], rows[3102]["gtv_m2"]) == (Decimal("0.00"),) * 3
    assert rows[3102]["gtv_ok"] == "No"
    assert rows[3103]["gtv_m0"] is None and rows[3103]["gtv_avg"] is None and rows[3103]["gtv_ok"] == "No"


def test_month_all_null_amounts_is_null(spark):
    b = book(spark, agents=[agent(3100)], txns=[sale(3100, "Oct-23", None), sale(3100, "Oct-23", None)])
    row = agent_features(b, AS_OF).first()
    assert row["gtv_m0"] is None
    assert row["gtv_m1"] == Decimal("0.00") and row["gtv_m2"] == Decimal("0.00")


def test_live_status_spellings(spark):
    snaps = spark.createDataFrame(
        [
            snap("C1", AS_OF, "Closed"),
            snap("C1", AS_OF, "PRECLOSED"),
            snap("C1", AS_OF, None),
            snap("C1", AS_OF, " Closed"),
            snap("C2", AS_OF, "Foreclosure"),
            snap("C2", AS_OF, "Written Off"),
        ],
        "snapshot_date date, account_no string, urn string, account_status string, overdue_days bigint, "
        "emi_paid bigint, max_overdue_days bigint, principal_outstanding decimal(18,2)",
    )
    got = {r["urn"]: r["live_accounts"] for r in live_account_count(snaps, AS_OF).collect()}
    assert got == {"C2": 2}


def test_closed_on_as_of_counts_day_after_does_not(spark):
    accounts = [
        ("L1", "U1", "7", "JLG", 1000.0, "Low Risk", date(2022, 1, 1), date(2024, 1, 1), 1, AS_OF),
        ("L2", "U2", "7", "JLG", 1000.0, "Low Risk", date(2022, 1, 1), date(2024, 1, 1), 1, AS_OF + timedelta(1)),
    ]
    b = book(spark, agents=[agent(3100, urn="U1"), agent(3101, urn="U2")], accounts=accounts)
    rows = _by_key(agent_features(b, AS_OF))
    assert rows[3100]["closed_loans"] == 1
    assert rows[3101]["closed_loans"] is None


def test_no_loans_passes_history_rules(spark):
    b = book(spark, agents=[agent(3100, urn="U9")], txns=[sale(3100, "Oct-23", "80000")])
    row = agent_features(b, AS_OF).first()
    assert (row["live_accounts"], row["activity_status"]) == (0, "Inactive")
    flags = with_rule_flags(agent_features(b, AS_OF)).first()
    assert all(flags[f"ok_{r}"] for r in ("emi", "dpd_m0", "dpd_m1", "dpd_m2", "overdue", "writeoff", "otr", "dls"))
    assert flags["eligible"]


def _eligible_keys(b):
    return set(_by_key(eligibility_filter(agent_features(b, AS_OF))))


def _history_case(spark, snaps_by_urn):
    agents, txns, snaps = [], [], []
    for i, (urn, rows) in enumerate(snaps_by_urn.items()):
        agents.append(agent(3100 + i, urn=urn))
        txns.append(sale(3100 + i, "Oct-23", "80000"))
        snaps += rows
    return book(spark, agents=agents, txns=txns, snapshots=snaps)


def test_fewest_instalments_rule(spark):
    b = _history_case(
        spark,
        {
            "U1": [snap("U1", AS_OF, emi=11, account="a"), snap("U1", AS_OF, emi=30, account="b")],
            "U2": [snap("U2", AS_OF, emi=12)],
        },
    )
    assert _eligible_keys(b) == {3101}


def test_dpd_zero_or_missing_passes(spark):
    e1 = date(2023, 9, 30)
    b = _history_case(
        spark,
        {
            "U0": [snap("U0", e1, overdue=0)],
            "U1": [snap("U1", e1, overdue=None)],
            "U2": [snap("U2", e1, overdue=1)],
            "U3": [snap("U3", e1, overdue=-1)],
        },
    )
    assert _eligible_keys(b) == {3100, 3101}


def test_worst_overdue_spell(spark):
    b = _history_case(
        spark, {"U0": [snap("U0", AS_OF, max_overdue=30)], "U1": [snap("U1", AS_OF, max_overdue=31)]}
    )
    assert _eligible_keys(b) == {3100}


def test_missing_snapshot_stops_the_run(spark):
    b = book(spark, agents=[agent(3100)], snapshots=[snap("X", AS_OF), snap("X", date(2023, 9, 30))])
    with pytest.raises(MissingSnapshotError):
        eligibility_run(b, AS_OF)


def test_written_back_writeoff_is_not_a_flag(spark):
    wo = [("W1", "U1", 1, date(2023, 1, 1), Decimal("10.00"), "FY22-23"), ("W2", "U2", None, date(2023, 1, 1), Decimal("1"), "FY22-23")]
    b = book(spark, agents=[agent(3100, urn="U1"), agent(3101, urn="U2")], writeoffs=wo)
    assert {r["writeoff"] for r in agent_features(b, AS_OF).collect()} == {"No"}


def test_dls_duplicates_and_null_keys(spark):
    dls = [("U1", date(2023, 1, 1), "src"), ("U1", date(2023, 2, 1), "src"), (None, date(2023, 1, 1), "src")]
    b = book(spark, agents=[agent(3100, urn="U1"), agent(3101, urn=None)], dls=dls)
    rows = agent_features(b, AS_OF).collect()
    assert len(rows) == 2
    assert {r["user_key"]: r["dls"] for r in rows} == {3100: "Yes", 3101: "No"}
    matched = agent_features(b, AS_OF, null_safe=True).collect()
    assert {r["user_key"]: r["dls"] for r in matched} == {3100: "Yes", 3101: "Yes"}


def test_bureau_keys_and_missing_amounts(spark):
    extract = spark.createDataFrame(
        [bureau_row("007"), bureau_row(""), bureau_row("008", overdue="NA", emi=" N/A ", outstanding="12.5")],
        BUREAU,
    )
    clean, quarantine = bu.bureau_ingest(extract)
    summary = {r["applicant_id"]: r for r in bu.bureau_summary(clean).collect()}
    assert set(summary) == {"007", "008"}
    assert summary["008"]["overdue_amt"] == Decimal("0.00") and summary["008"]["instalment_amt"] == Decimal("0.00")
    assert quarantine.count() == 0


def test_unreadable_amount_is_quarantined(spark):
    # Deliberately corrupted amounts, made up for the test.
    extract = spark.createDataFrame([bureau_row("1", overdue="12,5"), bureau_row("2", emi="NULL")], BUREAU)
    clean, quarantine = bu.bureau_ingest(extract)
    assert clean.count() == 0
    assert sorted(r["applicant_id"] for r in quarantine.collect()) == ["1", "2"]


def _screen(spark, bureau_rows, candidates):
    cands = spark.createDataFrame(candidates, SCREENING)
    return bureau_screening_run(cands, spark.createDataFrame(bureau_rows, BUREAU))


def test_bureau_sum_then_truncate(spark):
    cand = [(f"U{i}", m, "7", "Low Risk", 1000.0, date(2025, 1, 1)) for i, m in enumerate(["m1", "m2", "m3", "m4", "m5", "m6"])]
    rows = [
        bureau_row("m1", overdue="0.99"),
        bureau_row("m2", overdue="0.60"),
        bureau_row("m2", overdue="0.60"),
        bureau_row("m3", before="5000.99"),
        bureau_row("m4", before="5001"),
        bureau_row("m5", last="0.40"),
    ]
    got = {r["mobile_number"] for r in _screen(spark, rows, cand).collect()}
    assert got == {"m1", "m3", "m5"}


def test_candidate_without_bureau_record_is_dropped(spark):
    cand = [("U1", "m1", "7", "Low Risk", 1.0, date(2025, 1, 1)), ("U2", None, "7", "Low Risk", 1.0, date(2025, 1, 1))]
    assert _screen(spark, [bureau_row("m9")], cand).count() == 0


def test_offer_record_fields(spark):
    limits = spark.createDataFrame([("00123", "7", 50000.0, 15000.0), (None, "7", 1.0, 1.0)], LIMITS)
    rows = offer_records(limits, date(2023, 10, 31), datetime(2023, 11, 2, 10, 15, 30)).collect()
    first = [r for r in rows if r["urn"] == "00123"][0]
    assert first["offer_id"] == "00123_7_202311"
    assert (first["start_date"], first["end_date"]) == ("2023-10-01", "2023-10-31")
    assert first["time_stamp"] == "2023-11-02 10:15:30"
    assert (first["pre_approved"], first["risk_score"], first["top_up_roi"]) == ("Y", 0, "17")
    assert [r for r in rows if r["urn"] is None][0]["offer_id"] is None


def test_append_twice_keeps_both_batches(spark, scratch):
    limits = spark.createDataFrame([("1", "7", 50000.0, 15000.0)], LIMITS)
    table = f"{scratch}/offers"
    for _ in range(2):
        offer_publish_run(limits, date(2023, 10, 31), datetime(2023, 11, 2, 10, 15, 30), offers_table=table)
    assert spark.read.parquet(table).count() == 2


@pytest.mark.parametrize(
    "amount,grade,topup,fee,emi6,emi12,rate",
    [
        (60000.0, "Low Risk", 23000.0, 271.40, -4111.87, -2180.44, 24.5),
        (30000.0, "Medium Risk", 13200.0, 155.76, -2369.81, -1261.00, 26.0),
        (10000.0, "High Risk", 10000.0, 118.00, -1802.87, -962.62, 27.5),
        (30000.0, "Ungraded", 12000.0, 141.60, -2000.00, -1000.00, 0.0),
    ],
)
def test_topup_pricing_examples(spark, amount, grade, topup, fee, emi6, emi12, rate):
    df = spark.createDataFrame([("U", "m", "7", grade, amount, date(2024, 10, 31))], SCREENING)
    r = topup_quote(df, date(2023, 10, 31)).first()
    assert r["topup_roi"] == rate
    assert r["topup_amount"] == pytest.approx(topup)
    assert r["processing_fee"] == pytest.approx(fee)
    assert (r["emi_6m"], r["emi_12m"]) == (emi6, emi12)
    assert r["remaining_tenure"] == pytest.approx(366 / 30)


def test_topup_null_amount_stays_null(spark):
    df = spark.createDataFrame([("U", "m", "7", "Low Risk", None, date(2024, 10, 31))], SCREENING)
    r = topup_quote(df, date(2023, 10, 31)).first()
    assert all(r[c] is None for c in ("base_topup", "topup_amount", "processing_fee", "emi_6m", "emi_12m"))


def test_limit_rounding_half_to_even(spark):
    limits = spark.createDataFrame([("1", "7", 20000.5, 1.0), ("2", "7", 20001.5, 1.0), ("3", "7", None, 1.0)], LIMITS)
    got = {r["urn"]: (r["max_amount"], r["min_amount"]) for r in limit_bounds(limits).collect()}
    assert got == {"1": (20000, 15000), "2": (20002, 15000), "3": (None, 15000)}


def test_per_period_tables_stack_into_one_snapshot_table(spark):
    from agentlend.sources.tables import stack_period_tables

    cols = "account_no string, urn string, overdue_days bigint"
    stacked = stack_period_tables(
        {
            date(2023, 9, 30): spark.createDataFrame([("A", "U", 3)], cols),
            date(2023, 10, 24): spark.createDataFrame([("A", "U")], "account_no string, urn string"),
        }
    )
    assert stacked.columns == ["snapshot_date", "account_no", "urn", "overdue_days"]
    assert sorted((r[0], r[3]) for r in stacked.collect()) == [(date(2023, 9, 30), 3), (date(2023, 10, 24), None)]


def test_normalize_keys_and_fill_defaults(spark):
    from agentlend.functions.columns import fill_defaults
    from agentlend.sources.files import normalize_keys

    df = spark.createDataFrame([(12.0, None), (float("nan"), 3)], "urn double, n bigint")
    out = fill_defaults(normalize_keys(df, ["urn"]), {"n": 0}).collect()
    assert [(r["urn"], r["n"]) for r in out] == [("12", 0), (None, 3)]


def test_tradeline_profile_sets_unreadable_rows_aside(spark):
    # One deliberately corrupted amount, made up for the test.
    extract = spark.createDataFrame(
        [bureau_row("m1", overdue="1.50"), bureau_row("m1", overdue="2"), bureau_row("m2", overdue="x9")], BUREAU
    )
    r = bu.tradeline_profile(extract).first()
    assert (r["tradelines"], r["quarantined"], r["applicants"]) == (3, 1, 1)
    assert r["overdue_amt"] == Decimal("3.50") and r["outstanding_amt"] == Decimal("2000.00")


def test_roster_by_date_expands_agents_to_the_dates_after_onboarding(spark):
    from agentlend.operators.roster import roster_by_date

    agents = spark.createDataFrame(
        [agent(4100, datetime(2023, 9, 15)), agent(4101, datetime(2023, 8, 1)), agent(4102, datetime(2023, 10, 25))],
        AGENTS,
    )
    dates = [date(2023, 8, 31), date(2023, 9, 30), AS_OF]
    got = sorted((r["user_key"], r["as_of"]) for r in roster_by_date(agents, dates).collect())
    assert got == [
        (4100, date(2023, 9, 30)),
        (4100, AS_OF),
        (4101, date(2023, 8, 31)),
        (4101, date(2023, 9, 30)),
        (4101, AS_OF),
    ]
