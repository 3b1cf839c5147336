"""Small hand-built input tables for boundary tests (the rows are made up for the tests)."""

from __future__ import annotations

import itertools
from datetime import date, datetime
from decimal import Decimal

from agentlend.sources.tables import LoanBook

AGENTS = (
    "user_key bigint, branch_name string, branch_code string, mobile_number string, "
    "approved_on timestamp_ntz, urn string"
)
TXNS = "txn_id bigint, user_key bigint, year_date string, itd_amount decimal(18,2), booked_at timestamp_ntz"
SNAPSHOTS = (
    "snapshot_date date, account_no string, urn string, account_status string, overdue_days bigint, "
    "emi_paid bigint, max_overdue_days bigint, principal_outstanding decimal(18,2)"
)
ACCOUNTS = (
    "account_no string, urn string, branch_code string, product string, sanctioned_amount double, "
    "risk_grade string, disbursed_date date, maturity_date date, account_closed int, closed_date date"
)
WRITEOFFS = (
    "writeoff_ref string, urn string, written_back_status int, writeoff_date date, "
    "writeoff_amount decimal(18,2), fiscal_year string"
)
OTR = "account_no string, urn string, restructure_date date, otr_scheme string"
DLS = "urn string, listed_on date, list_source string"
BUREAU = (
    "reference_no string, bureau_member string, account_type string, report_date string, "
    "wof_amt_before_2years string, wof_amt_inlast_2years string, overdue_amt_non_clsdloans string, "
    "monthly_emi_amt_non_clsdloans string, oustanding_amt_non_clsdloans string"
)
SCREENING = (
    "urn string, mobile_number string, branch_code string, risk_grade string, sanctioned_amount double, "
    "maturity_date date"
)
LIMITS = "urn string, branch_code string, max_amount_approved double, min_amount_approved double"
OFFERS = (
    "offer_id string, urn string, branch_code string, pre_approved string, product string, start_date string, "
    "end_date string, risk_score bigint, top_up_roi string, max_amount_approved double, "
    "min_amount_approved double, time_stamp string"
)

AS_OF = date(2023, 10, 24)
PERIOD_ENDS = (date(2023, 10, 24), date(2023, 9, 30), date(2023, 8, 31))


def agent(user_key, approved_on=datetime(2022, 1, 10, 9, 0), urn="U1", mobile="9000000001", branch="7"):
    return (user_key, f"BR_{branch}", branch, mobile, approved_on, urn)


_TXN_IDS = itertools.count(1)


def sale(user_key, label, amount, txn_id=None):
    amt = None if amount is None else Decimal(str(amount))
    return (txn_id if txn_id is not None else next(_TXN_IDS), user_key, label, amt, datetime(2023, 10, 5, 12, 0))


def snap(urn, when, status="Open", overdue=0, emi=20, max_overdue=0, account="A1", principal="1000.00"):
    return (when, account, urn, status, overdue, emi, max_overdue, Decimal(principal))


def filler_snapshots():
    """One row on each period end for a customer no agent has, so the run's snapshot check passes."""
    return [snap("FILLER", d, account="F1") for d in PERIOD_ENDS]


def bureau_row(ref, before="0", last="0", overdue="0", emi="100", outstanding="1000"):
    return (ref, "MFI-A", "Gold", "01-10-2023", before, last, overdue, emi, outstanding)


def book(spark, agents=(), txns=(), snapshots=(), accounts=(), writeoffs=(), otr=(), dls=()) -> LoanBook:
    def df(rows, schema):
        return spark.createDataFrame(list(rows), schema)

    return LoanBook(
        agents=df(agents, AGENTS),
        txns=df(txns, TXNS),
        snapshots=df(snapshots, SNAPSHOTS),
        accounts=df(accounts, ACCOUNTS),
        writeoffs=df(writeoffs, WRITEOFFS),
        otr=df(otr, OTR),
        dls=df(dls, DLS),
    )
