"""Jobs that look ahead or search for near matches, compared with plain Python over the same tables.

The plain versions compare everything with everything, so they run on the smallest tables and on the odd ones.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from helpers import rows_of

from agentlend.functions.periods import MONTH_ABBREVIATIONS
from agentlend.operators.bureau import AMOUNT_FIELDS, BUREAU_FIELDS
from agentlend.plans import bureau, eligibility, monitoring, offers, reports

AS_OF = date(2023, 10, 24)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not there")
    return path


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def month_of(label: str | None) -> date | None:
    if label is None or label[:3] not in MONTH_ABBREVIATIONS:
        return None
    return date(2000 + int(label[4:]), MONTH_ABBREVIATIONS.index(label[:3]) + 1, 1)


def months_apart(later: date, earlier: date) -> int:
    return 12 * (later.year - earlier.year) + later.month - earlier.month


def back(month: date, n: int) -> date:
    count = 12 * month.year + month.month - 1 - n
    return date(count // 12, count % 12 + 1, 1)


def live(status: str | None) -> bool:
    return status is not None and "close" not in status.lower()


def loans(folder: str) -> dict[str, dict[date, dict]]:
    """One row per account and snapshot."""
    out = defaultdict(dict)
    for r in table(folder, "loan_snapshots"):
        out[r["account_no"]][r["snapshot_date"]] = r
    return out


def same(df, expected) -> None:
    assert rows_of(df.collect()) == rows_of(expected)


def test_part_month_projection(spark, folder):
    known = []
    for r in table(folder, "agent_txns"):
        month = month_of(r["year_date"])
        if month and month <= AS_OF and r["booked_at"].date() <= AS_OF:
            known.append((r["user_key"], month, max(0, (r["booked_at"].date() - month).days), r["itd_amount"] or Decimal(0)))
    triangle = defaultdict(Decimal)
    for _, month, age, amount in known:
        triangle[month, age] += amount
    run = AS_OF.replace(day=1)

    def total(month, age):
        return sum((x for (m, a), x in triangle.items() if m == month and a <= age), Decimal(0))

    def factor(month):
        out = 1.0
        for age in range((AS_OF - month).days, max(a for _, a in triangle) + 1):
            old = [m for m in {m for m, _ in triangle} if m < run and (AS_OF - m).days >= age + 1]
            before = sum(total(m, age) for m in old)
            out *= float(sum(total(m, age + 1) for m in old) / before) if before > 0 else 1.0
        return out

    recent = [back(run, i) for i in range(3)]
    factors = [factor(m) for m in recent]
    sums = defaultdict(lambda: [Decimal(0)] * 3)
    for key, month, _, amount in known:
        sums[key] = [s + (amount if month == m else 0) for s, m in zip(sums[key], recent, strict=True)]
    grown = {key: [float(s) * f for s, f in zip(own, factors, strict=True)] for key, own in sums.items()}
    assert factors[0] > 1 or len(known) < 10
    same(monitoring.part_month_projection_job(spark, folder), [(k, sums[k][0], g[0], sum(g) / 3) for k, g in grown.items()])


def test_sales_jumps(spark, folder):
    sums = defaultdict(lambda: defaultdict(Decimal))
    for r in table(folder, "agent_txns"):
        month = month_of(r["year_date"])
        if month and month <= AS_OF:
            sums[r["user_key"]][month] += r["itd_amount"] or 0
    expected = []
    for agent in reports.gtv_qualified_agents_job(spark, folder).collect():
        own = sums[agent.user_key]
        first = min(own)
        series = [own.get(back(AS_OF.replace(day=1), i), Decimal(0)) for i in range(months_apart(AS_OF, first), -1, -1)]
        n = len(series)
        k = max(range(1, n), key=lambda k: (abs(n * sum(series[:k]) - k * sum(series)), -k), default=0)
        if k >= 3 and n - k <= 3 and sum(series[k:]) / (n - k) >= 2 * sum(series[:k]) / k:
            expected.append((agent.user_key, back(first, -k), float(sum(series[:k])) / k, float(sum(series[k:])) / (n - k)))
    same(monitoring.sales_jumps_job(spark, folder), expected)


def test_mistyped_mobiles(spark, folder):
    taken = {r["mobile_number"] for name in ("screening_list", "field_agents") for r in table(folder, name)}
    clean = {r["applicant_id"]: r for r in bureau.bureau_summary_job(spark, folder).collect()}
    found = []
    for mobile in {r.mobile_number for r in bureau.bureau_unmatched_candidates_job(spark, folder).collect()} - {None}:
        for other in clean.keys() - taken:
            places = [i for i, (a, b) in enumerate(zip(mobile, other, strict=False)) if a != b]
            if len(mobile) != len(other) or not places:
                continue
            i = places[0]
            if len(places) == 1:
                found.append((mobile, other, "replaced"))
            elif places == [i, i + 1] and mobile[i : i + 2] == other[i : i + 2][::-1]:
                found.append((mobile, other, "swapped"))
    choices = Counter(m for m, _, _ in found)

    def passes(r):
        return not int(r["overdue_amt"]) and not int(r["writeoff_last_2y"]) and int(r["writeoff_before_2y"]) <= 5000

    same(monitoring.mistyped_mobiles_job(spark, folder), [(m, o, how, choices[m], passes(clean[o])) for m, o, how in found])


def test_double_reports(spark, folder):
    def number(text):
        text = (text or "").strip(" ")
        return Decimal(text).quantize(Decimal("0.01"), "ROUND_HALF_UP") if text and text[-1].isdigit() else Decimal(0)

    names = list(pq.read_schema(f"{folder}/bureau_records.parquet").names)
    rows = sorted({tuple(r[n] for n in names) for r in table(folder, "bureau_records") if r["reference_no"]}, key=lambda r: [(x is not None, x or "") for x in r])
    own = defaultdict(list)
    for row in rows:
        r = dict(zip(names, row, strict=True))
        amounts = dict(zip(AMOUNT_FIELDS, [number(r[f]) for f in list(BUREAU_FIELDS)[1:]], strict=True))
        own[r["reference_no"]].append((r["account_type"], r["bureau_member"], amounts))
    expected = []
    for applicant, lines in own.items():
        partner = {}
        for i, (kind, member, a) in enumerate(lines):
            near = []
            for j, (other_kind, other_member, b) in enumerate(lines):
                gaps = [(abs(a[x] - b[x]), max(a[x], b[x]), min(a[x], b[x])) for x in ("instalment_amt", "outstanding_amt")]
                if kind == other_kind and member != other_member and all(low > 0 and 20 * gap <= high for gap, high, low in gaps):
                    near.append((sum(g[0] for g in gaps), j))
            if near:
                partner[i] = min(near)[1]
        pairs = [(i, j) for i, j in partner.items() if i < j and partner.get(j) == i]
        if pairs:
            line = [applicant, len(pairs)]
            for x in ("overdue_amt", "outstanding_amt"):
                total = sum(a[x] for _, _, a in lines)
                line += [total, total - sum(min(lines[i][2][x], lines[j][2][x]) for i, j in pairs)]
            expected.append(tuple(line))
    same(monitoring.double_reports_job(spark, folder), expected)


def test_first_lateness(spark, folder):
    book, accounts = loans(folder), {r["account_no"]: r for r in table(folder, "loan_accounts")}
    dates = sorted({d for rows in book.values() for d in rows})
    counts = defaultdict(lambda: [0, 0])
    for number, rows in book.items():
        loan = accounts.get(number)
        if loan is None:
            continue
        for before, day in pairwise(dates):
            earlier = [r for d, r in rows.items() if d < day]
            if day in rows and live(rows[day]["account_status"]) and all((r["max_overdue_days"] or 0) <= 30 for r in earlier):
                if earlier or loan["disbursed_date"] > before:
                    start = loan["disbursed_date"]
                    quarter = date(start.year, (start.month - 1) // 3 * 3 + 1, 1)
                    cell = counts[loan["product"], quarter, months_apart(day, start)]
                    cell[0] += 1
                    cell[1] += rows[day]["max_overdue_days"] > 30
    share = lambda p, q, m: math.prod(1 - late / n for (p2, q2, m2), (n, late) in counts.items() if (p2, q2) == (p, q) and m2 <= m)
    same(monitoring.first_lateness_job(spark, folder), [(*key, n, late, share(*key)) for key, (n, late) in counts.items()])


def test_writeoff_forecast(spark, folder):
    book, accounts = loans(folder), {r["account_no"]: r["product"] for r in table(folder, "loan_accounts")}
    dates = sorted({d for rows in book.values() for d in rows})

    def state(r):
        status = (r["account_status"] or "").strip(" ").lower()
        if status == "written off" or "close" in status:
            return "written_off" if status == "written off" else "closed"
        days = r["overdue_days"]
        return "unknown" if days is None else next((s for most, s in ((0, "current"), (30, "1-30"), (60, "31-60"), (90, "61-90")) if days <= most), "90+")

    moves, today = defaultdict(Counter), defaultdict(list)
    for number, rows in book.items():
        if number in accounts:
            for a, b in pairwise(dates):
                if a in rows and b in rows:
                    moves[accounts[number], state(rows[a])][state(rows[b])] += 1
            if dates[-1] in rows:
                today[accounts[number], state(rows[dates[-1]])].append(rows[dates[-1]]["principal_outstanding"])
    share = defaultdict(float)
    for _ in range(20000):  # moving on and on; slow, but without any equation
        change = 0.0
        for (product, s), to in moves.items():
            if s not in ("written_off", "closed"):
                new = sum(n * (1.0 if t == "written_off" else 0.0 if t == "closed" else share[product, t]) for t, n in to.items()) / to.total()
                change = max(change, abs(new - share[product, s]))
                share[product, s] = new
        if change < 1e-14:
            break
    got = {(r.product, r.state): r for r in monitoring.writeoff_forecast_job(spark, folder).collect()}
    expected = {k: v for k, v in today.items() if k[1] not in ("written_off", "closed")}
    assert got.keys() == expected.keys()
    for key, amounts in expected.items():
        assert (got[key].accounts, got[key].outstanding) == (len(amounts), sum(amounts))
        assert got[key].writeoff_share == pytest.approx(share[key], abs=1e-7)
        assert got[key].expected_writeoff == pytest.approx(share[key] * float(sum(amounts)), abs=0.1)


def test_offer_outcomes(spark, folder):
    made, terms = {}, defaultdict(set)
    for r in table(folder, "published_offers"):
        day = datetime.fromisoformat(r["time_stamp"]).date()
        made[r["offer_id"]] = min(day, made.get(r["offer_id"], day))
        terms[r["urn"], r["product"]].add(r["offer_id"])
    late = {r["account_no"] for r in table(folder, "loan_snapshots") if (r["overdue_days"] or 0) > 30}
    credited = defaultdict(list)
    for r in table(folder, "loan_accounts"):
        if r["urn"] is not None and r["product"] is not None:
            fitting = [(made[o], o) for o in terms[r["urn"], r["product"]] if timedelta(0) <= r["disbursed_date"] - made[o] <= timedelta(60)]
            if fitting:
                credited[max(fitting)[1]].append(r)
    amount = lambda r: 0.0 if r["sanctioned_amount"] is None or math.isnan(r["sanctioned_amount"]) else r["sanctioned_amount"]
    expected = [(o, day, len(credited[o]), sum(map(amount, credited[o])), sum(r["account_no"] in late for r in credited[o])) for o, day in made.items()]
    same(monitoring.offer_outcomes_job(spark, folder), expected)


def test_rule_effect(spark, folder):
    as_of = date(2023, 6, 30)
    rows = table(folder, "loan_snapshots")
    seen = {r["urn"] for r in rows if r["overdue_days"] is not None and r["snapshot_date"] > as_of} - {None}
    late = {r["urn"] for r in rows if (r["overdue_days"] or 0) > 30 and r["snapshot_date"] > as_of}
    urns = {r["user_key"]: r["urn"] for r in table(folder, "field_agents")}
    borrowed = defaultdict(lambda: (0, Decimal(0)))
    for r in rows:
        if r["snapshot_date"] == as_of and live(r["account_status"]):
            n, owed = borrowed[r["urn"]]
            borrowed[r["urn"]] = (n + 1, owed + (r["principal_outstanding"] or 0))
    flags = eligibility.eligibility_rule_flags(monitoring.LoanBook.read(spark, folder), as_of).collect()
    flags = [r for r in flags if urns[r.user_key] in seen]
    expected = []
    for rule in monitoring.RULE_NAMES:
        failing, pairs = [r.user_key for r in flags if not r[f"ok_{rule}"]], []
        for key in failing:
            n, owed = borrowed[urns[key]]
            near = []
            for other in (r.user_key for r in flags if r[f"ok_{rule}"]):
                m, owes = borrowed[urns[other]]
                if urns[other] != urns[key] and m == n and 10 * abs(owes - owed) <= owed:
                    near.append((abs(owes - owed), other))
            if near:
                pairs.append((urns[key] in late, urns[min(near)[1]] in late))
        shares = [sum(side) / len(pairs) for side in zip(*pairs, strict=True)] if pairs else [None, None]
        expected.append((rule, len(failing), len(pairs), *shares))
    same(monitoring.rule_effect_job(spark, folder), expected)


def test_missing_urn_recheck(spark, folder):
    owners = defaultdict(set)
    for r in table(folder, "screening_list"):
        if r["urn"] is not None and r["mobile_number"] is not None:
            owners[r["mobile_number"]].add(r["urn"])
    eligible = {r.user_key for r in eligibility.eligibility_run_job(spark, folder).collect()}
    roster = [r for r in eligibility.agent_features_job(spark, folder).collect() if r.urn is None and len(owners[r.mobile_number]) == 1]
    got = {r.user_key: r for r in monitoring.missing_urn_recheck_job(spark, folder).collect()}
    assert got.keys() == {r.user_key for r in roster}
    for r in roster:
        found = got[r.user_key]
        assert {found.recovered_urn} == owners[r.mobile_number]
        assert found.was_eligible == (r.user_key in eligible) == (not {"vintage", "gtv"} & set(found.failed_rules))


def test_budgeted_offers(spark, folder):
    sales = {r.user_key: r.gtv_avg for r in eligibility.agent_features_job(spark, folder).collect()}
    limits = {r.user_key: r for r in offers.approved_limits_job(spark, folder).collect()}
    budget = sum(r.max_amount_approved for r in limits.values()) / 2
    expected, spent = [], 0.0
    for key in sorted(limits, key=lambda key: (-sales[key], key)):
        spent += limits[key].max_amount_approved
        if spent > budget:
            break
        r = limits[key]
        expected.append((key, r.urn, r.branch_code, sales[key], r.max_amount_approved, r.min_amount_approved, spent))
    same(offers.budgeted_offer_run_job(spark, folder), expected)
