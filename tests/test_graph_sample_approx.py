"""Identity clusters against a brute-force answer; audit-sample laws; approximation bounds."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from agentlend.operators import loans, sales
from agentlend.operators.identity import identity_clusters
from agentlend.operators.sampling import audit_sample
from agentlend.plans.eligibility import sample_size
from agentlend.sources.tables import LoanBook

from builders import AGENTS


def _brute_force_components(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders = defaultdict(list)
    for key, mobile, urn in rows:
        find(key)
        if mobile is not None:
            holders[("m", mobile)].append(key)
        if urn is not None:
            holders[("u", urn)].append(key)
    for keys in holders.values():
        for k in keys[1:]:
            parent[find(k)] = find(keys[0])
    groups = defaultdict(list)
    for key, _, _ in rows:
        groups[find(key)].append(key)
    return {k: (min(g), len(g)) for g in groups.values() if len(g) > 1 for k in g}


def test_identity_clusters_match_union_find(spark, scratch):
    ts = datetime(2022, 1, 1)
    rows = []
    # A made-up chain linked alternately by phone and customer number, six agents long.
    for i in range(6):
        rows.append((100 + i, f"p{(i + 1) // 2}", f"u{i // 2}"))
    # A hot phone number shared by forty agents, one of whom also links to the chain.
    rows += [(200 + i, "hot", None) for i in range(40)]
    rows.append((300, "hot", "u0"))
    rows += [(400, None, None), (401, "solo", None), (402, None, "alone")]
    rows += [(500, "pair", None), (501, "pair", None)]
    df = spark.createDataFrame([(k, "b", "1", m, ts, u) for k, m, u in rows], AGENTS)
    got = {r["user_key"]: (r["cluster_id"], r["cluster_size"]) for r in identity_clusters(df, scratch).collect()}
    assert got == _brute_force_components(rows)


def test_long_chain_converges_to_one_cluster(spark, scratch):
    ts = datetime(2022, 1, 1)
    # A made-up chain of 120 agents: neighbours share a phone or a customer number in turn,
    # and the keys run in scrambled order along the chain.
    keys = [(i * 37) % 120 + 1000 for i in range(120)]
    rows = [(k, f"p{(i + 1) // 2}", f"u{i // 2}") for i, k in enumerate(keys)]
    df = spark.createDataFrame([(k, "b", "1", m, ts, u) for k, m, u in rows], AGENTS)
    got = identity_clusters(df, scratch).collect()
    assert len(got) == 120
    assert {r["cluster_id"] for r in got} == {min(keys)}
    assert {r["cluster_size"] for r in got} == {120}


def test_audit_sample_laws(spark):
    rows = [(k, f"b{k % 3}") for k in range(1, 61)] + [(100 + k, "big") for k in range(200)]
    df = spark.createDataFrame(rows, "user_key bigint, branch_code string").withColumn("urn", F.col("user_key").cast("string"))
    first = audit_sample(df, seed=7).collect()
    again = audit_sample(df, seed=7).collect()
    other = audit_sample(df, seed=8).collect()
    sizes = defaultdict(int)
    for r in first:
        sizes[r["branch_code"]] += 1
    assert dict(sizes) == {"b0": sample_size(20), "b1": sample_size(20), "b2": sample_size(20), "big": sample_size(200)}
    assert sample_size(60) == 3 and sample_size(21) == 2
    keys = [r["user_key"] for r in first]
    assert len(keys) == len(set(keys))
    assert sorted(keys) == sorted(r["user_key"] for r in again)
    assert sorted(keys) != sorted(r["user_key"] for r in other)
    assert set(keys) <= {k for k, _ in rows}


@pytest.fixture(scope="module")
def loan_book(spark, sf001):
    return LoanBook.read(spark, sf001)


def test_distinct_borrowers_within_five_percent(loan_book):
    b = loan_book
    approx = {(r[0], r[1]): r[2] for r in loans.approx_distinct_borrowers(b.snapshots, b.accounts).collect()}
    exact = (
        b.snapshots.join(b.accounts.select("account_no", "branch_code"), "account_no")
        .groupBy("snapshot_date", "branch_code")
        .agg(F.count_distinct("urn"))
        .collect()
    )
    for d, br, n in exact:
        est = approx[(d, br)]
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(loan_book):
    b = loan_book
    got = {(r[0], r[1]): r for r in sales.gtv_quantiles_by_branch(b.txns, b.agents).collect()}
    per = (
        b.txns.groupBy("user_key", "year_date").agg(F.sum("itd_amount").alias("g")).where("g is not null")
        .join(b.agents.select("user_key", "branch_code"), "user_key")
        .groupBy("branch_code", "year_date").agg(F.sort_array(F.collect_list(F.col("g").cast("double"))).alias("v"))
        .collect()
    )
    for br, ym, values in per:
        r = got[(br, ym)]
        n = len(values)
        assert r["agents"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            lo = sum(v < est for v in values) + 1
            hi = sum(v <= est for v in values)
            assert lo - slack <= target <= hi + slack


def test_heavy_customers_thresholds(loan_book):
    snaps = loan_book.snapshots
    latest = snaps.agg(F.max("snapshot_date")).first()[0]
    day = snaps.where(F.col("snapshot_date") == latest)
    total = day.count()
    exact = {r[0]: r[1] for r in day.groupBy("urn").count().collect()}
    got = {r["urn"]: r["rows"] for r in loans.heavy_customers(snaps).collect()}
    assert {u for u, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[u] >= 0.005 * total and abs(n - exact[u]) <= 0.001 * total for u, n in got.items())
