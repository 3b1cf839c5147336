"""Withdrawals, approved amounts, threshold trials, back-tests, feed checks and text deliveries (all rows are made up)."""

from __future__ import annotations

import os
from datetime import date

import pytest
from builders import AS_OF, BUREAU, DLS, LIMITS, OFFERS, OTR, SCREENING, SNAPSHOTS, WRITEOFFS, bureau_row, snap

from agentlend.operators.limits import approved_limits
from agentlend.operators.loans import MissingSnapshotError
from agentlend.operators.monitoring import offer_withdrawals, snapshot_regressions, stale_tradelines
from agentlend.plans.bureau import bureau_delivery_screening, bureau_screening_run
from agentlend.plans.eligibility import eligibility_backfill, eligibility_run, screened_agents
from agentlend.plans.monitoring import policy_what_if, rule_backtest
from agentlend.sources.files import MissingColumnsError
from agentlend.sources.tables import BUREAU as BUREAU_TABLE
from agentlend.sources.tables import LoanBook, read_table


def offer(urn, start, most, n=1, stamp="2023-10-02 09:00:00", least=15000.0):
    return (f"{urn}_{n}", urn, "7", "Y", "BNPL", start, "2023-10-31", 0, "17", most, least, stamp)


def test_withdrawals_list_every_reason_once(spark):
    offers = spark.createDataFrame(
        [
            offer("A", "2023-10-01", 100.0),
            offer("A", "2023-10-01", 100.0),
            offer("A", "2023-10-01", float("nan"), 2),
            offer("B", "2023-10-01", None),
            offer("C", "2023-10-01", 5.0),
            offer("D", "2023-09-01", 5.0),
        ],
        OFFERS,
    )
    snapshots = spark.createDataFrame(
        [snap("A", AS_OF, overdue=3, max_overdue=31), snap("C", AS_OF, max_overdue=30), snap("D", AS_OF, overdue=9)], SNAPSHOTS
    )
    lists = (
        spark.createDataFrame([("W1", "B", 0, None, None, None), ("W2", "C", 1, None, None, None)], WRITEOFFS),
        spark.createDataFrame([], OTR),
        spark.createDataFrame([("A", None, None), ("B", None, None), ("B", None, None)], DLS),
    )
    got = {r["urn"]: tuple(r)[1:] for r in offer_withdrawals(offers, snapshots, *lists, AS_OF).collect()}
    assert got == {"A": (["A_1", "A_2"], 100.0, ["dpd", "overdue", "dls"]), "B": (["B_1"], None, ["writeoff", "dls"])}
    with pytest.raises(MissingSnapshotError):
        offer_withdrawals(offers, snapshots, *lists, date(2023, 9, 30))


def test_totals_that_fall_are_found_across_gaps(spark):
    days = [date(2023, m, 28) for m in (6, 7, 8, 9)]
    rows = [
        snap("U", days[0], emi=5, max_overdue=40),
        snap("U", days[2], emi=6, max_overdue=10),
        snap("U", days[2], emi=6, max_overdue=10),
        snap("U", days[3], emi=None, max_overdue=40),
        snap("V", days[0], emi=3, account="A2"),
        snap("V", days[1], emi=2, account="A2"),
    ]
    got = sorted(map(tuple, snapshot_regressions(spark.createDataFrame(rows, SNAPSHOTS)).collect()), key=lambda r: r[1])
    assert got == [(days[2], "A1", "U", 6, 5, 10, 40, True), (days[1], "A2", "V", 2, 3, 0, 0, False)]


def test_stale_tradelines_set_unreadable_dates_aside(spark):
    dates = ["15-10-2023", " 15-10-2023 ", "16-10-2023", "01-12-2023", "31-02-2023", "2023-10-01", "1-10-2023", "", None]
    rows = spark.createDataFrame([(None, "M", "T", d, "0", "0", "0", "0", "0") for d in dates], BUREAU)
    stale, unreadable = stale_tradelines(rows, date(2023, 10, 31))
    assert [(r["report_date"], r["age_days"]) for r in stale.collect()] == [(dates[0], 16), (dates[1], 16)]
    assert [r["report_date"] for r in unreadable.collect()] == dates[4:]


def test_approved_amounts_come_from_the_first_source_with_a_maximum(spark):
    agents = [(1, "A", 30000.0), (2, "B", 30000.0), (3, "C", 30000.0), (4, None, 90000.0), (5, "E", 90000.0)]
    screened = spark.createDataFrame([(k, u, "7", g) for k, u, g in agents], "user_key long, urn string, branch_code string, gtv_avg double")
    approved = [("A", "1", 50.0, 9.0), ("A", "2", 60.0, None), ("B", "7", None, 1.0), ("C", "7", float("nan"), 1.0), (None, "7", 1.0, 1.0)]
    offers = [
        offer("A", "2023-10-01", 7.0),
        offer("B", "2023-10-01", 8.0, stamp="2023-11-02 09:00:00", least=3.0),
        offer("B", "2023-10-01", 99.0),
        offer("C", "2023-10-01", None),
    ]
    result = approved_limits(screened, spark.createDataFrame(approved, LIMITS), spark.createDataFrame(offers, OFFERS))
    assert {r[0]: tuple(r)[3:] for r in result.collect()} == {
        1: (60.0, 60.0, "approved"),
        2: (8.0, 3.0, "published"),
        3: (12000.0, 12000.0, "sales"),
        4: (20000.0, 15000.0, "sales"),
        5: (20000.0, 15000.0, "sales"),
    }


def test_trials_and_back_tests_agree_with_the_runs(spark, sf0001):
    book, extract = LoanBook.read(spark, sf0001), read_table(spark, sf0001, BUREAU_TABLE)
    trials = {tuple(r)[:3]: tuple(r)[3:] for r in policy_what_if(book, extract, AS_OF).collect()}
    assert len(trials) == 36
    assert trials[25000, 12, 30] == (eligibility_run(book, AS_OF).count(), screened_agents(book, extract, AS_OF).count())
    back = rule_backtest(book).collect()
    runs = {r["as_of"]: r["count"] for r in eligibility_backfill(book).groupBy("as_of").count().collect()}
    assert len(back) == 12 * len({r["as_of"] for r in back})
    assert all(r["late"] <= r["followed"] <= r["agents"] for r in back)
    assert all(r["agents"] == runs.get(r["as_of"], 0) for r in back if r["agent_group"] == "eligible")


def test_text_deliveries_are_read_by_their_own_headers(spark, scratch):
    candidates = spark.createDataFrame([("U1", "0900", "7", "Low Risk", 1.0, None), ("U2", "0901", "7", "Low Risk", 1.0, None)], SCREENING)
    rows = [bureau_row("0900", overdue="0.60"), bureau_row("0900", overdue="0.60"), bureau_row("0901"), bureau_row("0901", before="x")]
    extract = spark.createDataFrame(rows, BUREAU)
    names = extract.columns
    paths = []
    for n, (order, part) in enumerate(((names, rows[::2]), (names[::-1], rows[1::2]))):
        paths.append(os.path.join(scratch, f"{n}.txt"))
        lines = [[*order, "note"]] + [[*(dict(zip(names, r, strict=True))[c] for c in order), '"a|b\nc ""d"""'] for r in part]
        with open(paths[-1], "w") as out:
            out.writelines("|".join(line) + "\n" for line in lines)
    want = bureau_screening_run(candidates, extract).collect()
    assert [r["urn"] for r in want] == ["U2"]
    assert bureau_delivery_screening(candidates, paths).collect() == want
    with open(os.path.join(scratch, "short.txt"), "w") as out:
        out.write("reference_no|overdue_amt_non_clsdloans\n0900|0\n")
    with pytest.raises(MissingColumnsError):
        bureau_delivery_screening(candidates, [*paths, os.path.join(scratch, "short.txt")])
