"""Laws the stage results obey on the sf0.01 tables."""

from __future__ import annotations

import dataclasses
from datetime import date

import pytest
from pyspark.sql import functions as F

from agentlend.operators import bureau as bu
from agentlend.operators import loans
from agentlend.operators.features import agent_features, features_by_date
from agentlend.operators.roster import agent_roster
from agentlend.operators.rules import eligibility_filter, rejection_reason_counts, with_rule_flags
from agentlend.plans.bureau import read_candidates
from agentlend.plans.eligibility import eligibility_change
from agentlend.policy import EligibilityPolicy
from agentlend.sources.tables import BUREAU, LoanBook, read_table

from helpers import rows_of

AS_OF = date(2023, 10, 24)


@pytest.fixture(scope="module")
def loan_book(spark, sf001):
    return LoanBook.read(spark, sf001)


def test_fused_profile_agrees_with_standalone_aggregates(loan_book):
    b = loan_book
    fused = loans.customer_profile(b.snapshots, b.accounts, b.writeoffs, b.otr, b.dls, [AS_OF])
    live = {r["urn"]: r["live_accounts"] for r in loans.live_account_count(b.snapshots, AS_OF).collect()}
    closed = {r["urn"]: r["closed_loans"] for r in loans.closed_loan_count(b.accounts, AS_OF).collect()}
    dpd = {r["urn"]: tuple(r)[1:] for r in loans.monthly_max_dpd(b.snapshots, AS_OF).collect()}
    rep = {r["urn"]: tuple(r)[1:] for r in loans.repayment_stats(b.snapshots, AS_OF).collect()}
    wo = {r["urn"] for r in loans.writeoff_flags(b.writeoffs).collect()}
    otr = {r["urn"] for r in loans.otr_flags(b.otr).collect()}
    dls = {r["urn"] for r in loans.dls_flags(b.dls).collect()}
    for r in fused.collect():
        u = r["urn"]
        assert r["live_accounts"] == live.get(u)
        assert r["closed_loans"] == closed.get(u)
        assert (r["dpd_m0"], r["dpd_m1"], r["dpd_m2"]) == dpd.get(u, (None, None, None))
        assert (r["emi_paid"], r["max_overdue_days"]) == rep.get(u, (None, None))
        assert bool(r["writeoff_hit"]) == (u in wo)
        assert bool(r["otr_hit"]) == (u in otr)
        assert bool(r["dls_hit"]) == (u in dls)


def test_one_feature_row_per_roster_row_and_eligible_subset(loan_book):
    features = agent_features(loan_book, AS_OF)
    roster = agent_roster(loan_book.agents, AS_OF)
    assert features.count() == roster.count() == features.select("user_key").distinct().count()
    eligible = {r[0] for r in eligibility_filter(features).select("user_key").collect()}
    assert eligible <= {r[0] for r in features.select("user_key").collect()}


@pytest.mark.parametrize(
    "change",
    [
        {"min_emi_paid": 15},
        {"max_overdue_days": 10},
        {"gtv_threshold": 40000},
        {"vintage_months": 6},
        {"min_user_key": 5000},
    ],
)
def test_tightening_a_threshold_never_adds_an_agent(loan_book, change):
    base = {r[0] for r in eligibility_filter(agent_features(loan_book, AS_OF)).select("user_key").collect()}
    strict = dataclasses.replace(EligibilityPolicy(), **change)
    tight = {
        r[0] for r in eligibility_filter(agent_features(loan_book, AS_OF, strict), strict).select("user_key").collect()
    }
    assert tight <= base


def test_result_does_not_depend_on_partitioning(loan_book):
    b = loan_book
    shuffled = LoanBook(
        agents=b.agents.repartition(3),
        txns=b.txns.repartition(7),
        snapshots=b.snapshots.repartition(5, "account_no"),
        accounts=b.accounts.repartition(2),
        writeoffs=b.writeoffs,
        otr=b.otr.repartition(4),
        dls=b.dls,
    )
    assert rows_of(agent_features(shuffled, AS_OF).collect()) == rows_of(agent_features(b, AS_OF).collect())


def test_several_dates_in_one_plan_equal_one_date_at_a_time(loan_book):
    dates = [date(2023, 8, 31), AS_OF]
    together = features_by_date(loan_book, dates)
    for d in dates:
        one = agent_features(loan_book, d)
        part = together.where(F.col("as_of") == F.lit(d)).drop("as_of")
        assert rows_of(part.collect()) == rows_of(one.collect())


def test_first_failing_counts_add_up(loan_book):
    flags = with_rule_flags(agent_features(loan_book, AS_OF))
    counts = rejection_reason_counts(flags).collect()
    rejected = flags.where(~F.col("eligible")).count()
    assert sum(r["first_failing"] for r in counts) == rejected
    assert [r["rule_order"] for r in counts] == list(range(1, 11))


def test_unmatched_and_joined_candidates_partition_the_list(spark, sf001):
    cands = read_candidates(spark, sf001)
    clean, _ = bu.bureau_ingest(read_table(spark, sf001, BUREAU))
    summary = bu.bureau_summary(clean)
    joined = bu.bureau_screen(cands, summary).count()
    unmatched = bu.bureau_unmatched(cands, summary).count()
    assert joined + unmatched == cands.count()


def test_eligibility_change_matches_flags_at_both_dates(loan_book):
    before, after = date(2023, 9, 30), AS_OF

    def eligible(d):
        f = with_rule_flags(agent_features(loan_book, d))
        return {r[0] for r in f.where("eligible").select("user_key").collect()}

    e_before, e_after = eligible(before), eligible(after)
    got = {r["user_key"]: r["change"] for r in eligibility_change(loan_book, before, after).collect()}
    want = {k: "gained" for k in e_after - e_before} | {k: "lost" for k in e_before - e_after}
    assert got == want


def test_backfill_equals_one_run_per_supported_date(loan_book):
    from agentlend.operators.loans import supported_as_of_dates
    from agentlend.plans.eligibility import eligibility_backfill, eligibility_run

    dates = supported_as_of_dates(loan_book.snapshots)
    assert dates[0] == date(2023, 6, 30) and dates[-1] == AS_OF
    backfill = eligibility_backfill(loan_book)
    for d in dates:
        want = eligibility_run(loan_book, d).select("user_key", "branch_code", "urn", "gtv_avg", "dpd_m0")
        got = backfill.where(F.col("as_of") == F.lit(d)).drop("as_of")
        assert rows_of(got.collect()) == rows_of(want.collect())


def test_audit_sample_of_eligible_agents(loan_book):
    from agentlend.operators.sampling import audit_sample
    from agentlend.plans.eligibility import eligibility_run, sample_size

    eligible = eligibility_run(loan_book, AS_OF).select("user_key", "branch_code", "urn")
    per_branch = {r[0]: r[1] for r in eligible.groupBy("branch_code").count().collect()}
    sample = audit_sample(eligible, seed=11).collect()
    keys = [r["user_key"] for r in sample]
    assert len(keys) == len(set(keys))
    assert set(keys) <= {r[0] for r in eligible.select("user_key").collect()}
    got = {}
    for r in sample:
        got[r["branch_code"]] = got.get(r["branch_code"], 0) + 1
    assert got == {b: sample_size(n) for b, n in per_branch.items() if sample_size(n) > 0}


def test_identity_clusters_on_the_roster(loan_book, scratch):
    from agentlend.operators.identity import identity_clusters

    rows = [(r[0], r[1], r[2]) for r in loan_book.agents.select("user_key", "mobile_number", "urn").collect()]
    parent = {k: k for k, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_holder = {}
    for k, m, u in rows:
        for token in ((("m", m),) if m is not None else ()) + ((("u", u),) if u is not None else ()):
            if token in first_holder:
                parent[find(k)] = find(first_holder[token])
            else:
                first_holder[token] = k
    members = {}
    for k, _, _ in rows:
        members.setdefault(find(k), []).append(k)
    want = {k: (min(g), len(g)) for g in members.values() if len(g) > 1 for k in g}
    got = {r[0]: (r[1], r[2]) for r in identity_clusters(loan_book.agents, scratch).collect()}
    assert got == want


def test_end_to_end_offers_every_screened_agent_once(spark, sf001, loan_book, scratch):
    from datetime import datetime

    from agentlend.operators.limits import approved_limits
    from agentlend.plans.eligibility import screened_agents
    from agentlend.plans.offers import preapproval_end_to_end, read_offers_table
    from agentlend.sources.tables import LIMITS, OFFERS

    extract, approved, offers = (read_table(spark, sf001, name) for name in (BUREAU, LIMITS, OFFERS))
    dates = (AS_OF, date(2023, 10, 31), datetime(2023, 11, 2, 10, 15, 30))
    places = {"review_dir": f"{scratch}/review", "offers_table": f"{scratch}/offers"}
    got = preapproval_end_to_end(loan_book, extract, approved, offers, *dates, **places).collect()
    amounts = approved_limits(screened_agents(loan_book, extract, AS_OF), approved, offers).collect()
    fields = ("urn", "branch_code", "max_amount_approved", "min_amount_approved")
    assert got and sorted(repr([r[c] for c in fields]) for r in got) == sorted(repr([r[c] for c in fields]) for r in amounts)
    for r in got:
        assert r["offer_id"] == (f"{r['urn']}_{r['branch_code']}_202311" if r["urn"] and r["branch_code"] else None)
    for name in ("eligible_agents", "screened_agents", "offer_records"):
        assert spark.read.parquet(f"{scratch}/review/{name}").count() >= len(got)
    preapproval_end_to_end(loan_book, extract, approved, offers, *dates, offers_table=places["offers_table"])
    table = [r["offer_id"] for r in read_offers_table(spark, places["offers_table"]).collect()]
    assert sorted(table) == sorted({r["offer_id"] for r in got} - {None})


def test_branch_trend_equals_per_date_branch_counts(loan_book):
    from agentlend.operators.loans import supported_as_of_dates
    from agentlend.plans.eligibility import branch_eligibility_trend

    got = {(r[0], r[1]): (r[2], r[3]) for r in branch_eligibility_trend(loan_book).collect()}
    want = {}
    for d in supported_as_of_dates(loan_book.snapshots):
        flags = with_rule_flags(agent_features(loan_book, d))
        for r in flags.groupBy("branch_code").agg(F.count(F.lit(1)), F.count(F.when(F.col("eligible"), 1))).collect():
            want[(d, r[0])] = (r[1], r[2])
    assert got == want
