"""The 24-column per-agent feature table as of one or more dates.

Plan shape, whatever the number of as-of dates:

1. the roster, one row per (as_of, agent);
2. sales reduced to one row per agent (one exchange on ``user_key``), with one
   column set per as-of date (``monthly_gtv_wide``);
3. every loan-book fact reduced to one row per customer (one exchange on
   ``urn``, see ``customer_profile_wide``), likewise;
4. two left joins onto the roster, on ``user_key`` and on ``urn`` alone, so
   neither aggregate is shuffled again; each row then takes its as-of date's
   columns.  Adaptive execution picks broadcast or sort-merge from the runtime
   sizes; no side is forced to broadcast.  Agents without a urn skip the loan
   join instead of piling onto one reducer.

A NULL urn matches nothing: such an agent gets NULL loan figures, 0 live
accounts and 'No' flags, and so passes the loan-history rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlend.functions.columns import activity_status, fill_defaults, gtv_average, gtv_flag, yes_no
from agentlend.operators.joins import left_join_keyed
from agentlend.operators.loans import customer_profile_wide, profile_columns
from agentlend.operators.roster import roster_by_date, with_vintage
from agentlend.operators.sales import gtv_columns, monthly_gtv_wide
from agentlend.policy import EligibilityPolicy
from agentlend.sources.tables import LoanBook

ROSTER_WITH_VINTAGE = (
    "as_of",
    "user_key",
    "branch_name",
    "branch_code",
    "mobile_number",
    "onboard_date",
    "urn",
    "vintage_6m",
    "vintage_bucket",
)

FEATURE_COLUMNS = (
    "user_key",
    "branch_name",
    "branch_code",
    "mobile_number",
    "onboard_date",
    "urn",
    "vintage_6m",
    "vintage_bucket",
    "gtv_m2",
    "gtv_m1",
    "gtv_m0",
    "gtv_avg",
    "gtv_ok",
    "live_accounts",
    "activity_status",
    "closed_loans",
    "dpd_m0",
    "dpd_m1",
    "dpd_m2",
    "emi_paid",
    "max_overdue_days",
    "writeoff",
    "otr",
    "dls",
)


def features_by_date(
    book: LoanBook,
    as_of_dates: Sequence[date],
    policy: EligibilityPolicy = EligibilityPolicy(),
    null_safe: bool = False,
) -> DataFrame:
    """Feature rows keyed by (as_of, user_key): ``as_of`` followed by the 24 feature columns.

    ``null_safe=True`` lets an agent without a urn match the loan-book rows that
    have none (NULL equal to NULL), as spreadsheet merges do; by default a NULL
    urn matches nothing.
    """
    dates = sorted(set(as_of_dates))
    months = policy.gtv_months
    roster = with_vintage(roster_by_date(book.agents, dates, policy), policy)
    gtv = monthly_gtv_wide(book.txns, dates, months)
    profile = customer_profile_wide(
        book.snapshots, book.accounts, book.writeoffs, book.otr, book.dls, dates, months, keep_null_urn=null_safe
    )
    # Joins on the aggregates' own keys, so neither aggregate is shuffled again;
    # each row then takes its as-of date's columns.
    with_sales = roster.join(gtv, "user_key", "left")
    if null_safe:
        p = profile.withColumnRenamed("urn", "_p_urn")
        joined = with_sales.join(p, F.col("urn").eqNullSafe(F.col("_p_urn")), "left").drop("_p_urn")
    else:
        joined = left_join_keyed(with_sales, profile, ["urn"], "urn")
    picks = {**gtv_columns(dates, months), **profile_columns(dates, months)}
    joined = joined.select(*ROSTER_WITH_VINTAGE, *[c.alias(n) for n, c in picks.items()])
    gtv_cols = [f"gtv_m{i}" for i in reversed(range(months))]
    derived = fill_defaults(joined, {"live_accounts": 0}).withColumns(
        {
            "gtv_avg": gtv_average(gtv_cols),
            "writeoff": yes_no("writeoff_hit"),
            "otr": yes_no("otr_hit"),
            "dls": yes_no("dls_hit"),
        }
    ).withColumns(
        {"gtv_ok": gtv_flag("gtv_avg", policy.gtv_threshold), "activity_status": activity_status("live_accounts")}
    )
    return derived.select("as_of", *FEATURE_COLUMNS)


def agent_features(
    book: LoanBook, as_of: date, policy: EligibilityPolicy = EligibilityPolicy(), null_safe: bool = False
) -> DataFrame:
    """The 24-column feature table of one as-of date, one row per roster agent."""
    return features_by_date(book, [as_of], policy, null_safe).drop("as_of")
