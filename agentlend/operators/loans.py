"""Operators over the loan book: snapshots, accounts and exclusion lists.

Snapshot reads filter ``snapshot_date`` with literal dates, which reach the
Parquet scan as pushed filters (and prune partitions of a date-partitioned
table).  Per-customer aggregates drop NULL keys before grouping: a NULL urn
never matches an agent, and dropping it early keeps the keyless rows out of
the shuffle.  A placeholder customer holding a tenth of all loans is absorbed
by partial aggregation before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlend.functions.columns import dpd_bucket, is_live_status, mentions_close
from agentlend.functions.periods import period_ends


class MissingSnapshotError(RuntimeError):
    """A snapshot that an as-of run needs is absent."""


# ------------------------------------------------------------------ snapshot selection


def snapshot_window(snapshots: DataFrame, as_of: date, months: int = 3) -> DataFrame:
    """Snapshot rows dated on the as-of date or on the previous month ends it needs."""
    return snapshots.where(F.col("snapshot_date").isin(*period_ends(as_of, months)))


def snapshot_completeness(snapshots: DataFrame, as_of: date, months: int = 3) -> DataFrame:
    """Row count of every required snapshot, newest first, 0 when absent.

    One aggregate over the pushed-down date filter, expanded to one row per
    period without a join.
    """
    ends = period_ends(as_of, months)
    counts = snapshots.where(F.col("snapshot_date").isin(*ends)).agg(
        *[F.count(F.when(F.col("snapshot_date") == F.lit(e), F.lit(1))).alias(f"_n{i}") for i, e in enumerate(ends)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("period"), F.lit(e).alias("snapshot_date"), F.col(f"_n{i}").alias("row_count"))
            for i, e in enumerate(ends)
        ]
    )
    return counts.select(F.inline(rows)).withColumn("present", F.col("row_count") > 0)


def require_snapshots(snapshots: DataFrame, as_of_dates: Sequence[date], months: int = 3) -> None:
    """Raise ``MissingSnapshotError`` unless every period end of every as-of date has rows.

    A missing snapshot must stop the run: with no rows every customer would
    look clean and pass the history rules.
    """
    needed = sorted({e for d in as_of_dates for e in period_ends(d, months)})
    found = {
        r["snapshot_date"]
        for r in snapshots.where(F.col("snapshot_date").isin(*needed)).select("snapshot_date").distinct().collect()
    }
    missing = [e for e in needed if e not in found]
    if missing:
        raise MissingSnapshotError(f"loan snapshots missing for {', '.join(str(m) for m in missing)}")


def snapshot_dates(snapshots: DataFrame) -> list[date]:
    """The distinct snapshot dates in order, a list bounded by the calendar."""
    return [r[0] for r in snapshots.where(F.col("snapshot_date").isNotNull()).select("snapshot_date").distinct().sort("snapshot_date").collect()]


def next_snapshot_date(dates: Sequence[date]) -> Column:
    """The date that follows the row's ``snapshot_date`` in ``dates``; NULL for the last."""
    pairs = [F.lit(d) for pair in zip(dates, dates[1:]) for d in pair]
    return F.element_at(F.create_map(*pairs), F.col("snapshot_date")) if pairs else F.lit(None).cast("date")


def supported_as_of_dates(snapshots: DataFrame, months: int = 3) -> list[date]:
    """Snapshot dates whose every required period end is present."""
    dates = snapshot_dates(snapshots)
    return [d for d in dates if all(e in dates for e in period_ends(d, months))]


# ------------------------------------------------------------------ per-customer aggregates


def live_account_count(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Live loan rows per customer in the as-of snapshot (repeated rows counted)."""
    return (
        snapshots.where(
            (F.col("snapshot_date") == F.lit(as_of)) & F.col("urn").isNotNull() & is_live_status("account_status")
        )
        .groupBy("urn")
        .agg(F.count(F.lit(1)).alias("live_accounts"))
    )


def closed_loan_count(accounts: DataFrame, as_of: date) -> DataFrame:
    """Loans per customer closed on or before the as-of date."""
    return (
        accounts.where(
            (F.col("account_closed") == 1) & F.col("urn").isNotNull() & (F.col("closed_date") <= F.lit(as_of))
        )
        .groupBy("urn")
        .agg(F.count(F.lit(1)).alias("closed_loans"))
    )


def monthly_max_dpd(snapshots: DataFrame, as_of: date, months: int = 3) -> DataFrame:
    """Worst days past due per customer on each period end, in one pass."""
    ends = period_ends(as_of, months)
    return (
        snapshots.where(F.col("snapshot_date").isin(*ends) & F.col("urn").isNotNull())
        .groupBy("urn")
        .agg(
            *[
                F.max(F.when(F.col("snapshot_date") == F.lit(e), F.col("overdue_days"))).alias(f"dpd_m{i}")
                for i, e in enumerate(ends)
            ]
        )
    )


def repayment_stats(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Fewest instalments paid and worst overdue spell per customer in the as-of snapshot."""
    return (
        snapshots.where((F.col("snapshot_date") == F.lit(as_of)) & F.col("urn").isNotNull())
        .groupBy("urn")
        .agg(F.min("emi_paid").alias("emi_paid"), F.max("max_overdue_days").alias("max_overdue_days"))
    )


def writeoff_customers(writeoffs: DataFrame) -> DataFrame:
    """Distinct customers with a write-off still written off (status 0)."""
    return writeoffs.where((F.col("written_back_status") == 0) & F.col("urn").isNotNull()).select("urn").distinct()


def otr_customers(otr: DataFrame) -> DataFrame:
    """Distinct customers with a one-time restructured loan."""
    return otr.where(F.col("urn").isNotNull()).select("urn").distinct()


def dls_customers(dls: DataFrame) -> DataFrame:
    """Distinct customers on the exclusion list, however often listed."""
    return dls.where(F.col("urn").isNotNull()).select("urn").distinct()


def writeoff_flags(writeoffs: DataFrame) -> DataFrame:
    return writeoff_customers(writeoffs).withColumn("writeoff", F.lit("Yes"))


def otr_flags(otr: DataFrame) -> DataFrame:
    return otr_customers(otr).withColumn("otr", F.lit("Yes"))


def dls_flags(dls: DataFrame) -> DataFrame:
    return dls_customers(dls).withColumn("dls", F.lit("Yes"))


# ------------------------------------------------------------------ fused customer profile

PROFILE_COLUMNS = (
    "live_accounts",
    "closed_loans",
    "dpd_m0",
    "dpd_m1",
    "dpd_m2",
    "emi_paid",
    "max_overdue_days",
    "writeoff_hit",
    "otr_hit",
    "dls_hit",
)


def customer_profile_wide(
    snapshots: DataFrame,
    accounts: DataFrame,
    writeoffs: DataFrame,
    otr: DataFrame,
    dls: DataFrame,
    as_of_dates: Sequence[date],
    months: int = 3,
    keep_null_urn: bool = False,
) -> DataFrame:
    """Every per-customer loan fact of the eligibility rules, for every as-of date, in one shuffle.

    The snapshot window, closed loans and the three exclusion lists are
    projected to a common shape, stacked with ``unionByName`` and grouped once
    by ``urn`` with conditional aggregates, instead of five aggregates and five
    joins.  The current snapshot is scanned once for the live count, the DPDs
    and the repayment figures.  Result: one row per urn with the three list
    flags and one set of figures per as-of date (``profile_columns`` picks a
    date's set); it stays partitioned by ``urn``, so a join on ``urn`` does not
    shuffle it again.  With ``keep_null_urn`` the keyless rows form one more
    group, whose key is NULL.
    """
    dates = sorted(set(as_of_dates))
    all_ends = sorted({e for d in dates for e in period_ends(d, months)})
    keyed = F.lit(True) if keep_null_urn else F.col("urn").isNotNull()
    snap = snapshots.where(F.col("snapshot_date").isin(*all_ends) & keyed).select(
        "urn",
        F.lit(0).alias("kind"),
        "snapshot_date",
        is_live_status("account_status").alias("live"),
        "overdue_days",
        "emi_paid",
        "max_overdue_days",
    )
    closed = accounts.where(
        (F.col("account_closed") == 1) & keyed & (F.col("closed_date") <= F.lit(dates[-1]))
    ).select("urn", F.lit(1).alias("kind"), "closed_date")
    lists = [
        writeoffs.where((F.col("written_back_status") == 0) & keyed).select("urn", F.lit(2).alias("kind")),
        otr.where(keyed).select("urn", F.lit(3).alias("kind")),
        dls.where(keyed).select("urn", F.lit(4).alias("kind")),
    ]
    facts = snap
    for part in [closed, *lists]:
        facts = facts.unionByName(part, allowMissingColumns=True)

    kind, sdate = F.col("kind"), F.col("snapshot_date")
    aggs = [
        F.max(kind == 2).alias("writeoff_hit"),
        F.max(kind == 3).alias("otr_hit"),
        F.max(kind == 4).alias("dls_hit"),
    ]
    for j, d in enumerate(dates):
        ends = period_ends(d, months)
        cur = (kind == 0) & (sdate == F.lit(ends[0]))
        aggs += [
            F.sum(F.when(cur & F.col("live"), F.lit(1))).alias(f"_live{j}"),
            F.sum(F.when((kind == 1) & (F.col("closed_date") <= F.lit(d)), F.lit(1))).alias(f"_closed{j}"),
            *[
                F.max(F.when((kind == 0) & (sdate == F.lit(e)), F.col("overdue_days"))).alias(f"_dpd{j}_{i}")
                for i, e in enumerate(ends)
            ],
            F.min(F.when(cur, F.col("emi_paid"))).alias(f"_emi{j}"),
            F.max(F.when(cur, F.col("max_overdue_days"))).alias(f"_mod{j}"),
        ]
    return facts.groupBy("urn").agg(*aggs)


def profile_columns(as_of_dates: Sequence[date], months: int = 3, as_of: str = "as_of") -> dict[str, F.Column]:
    """The ``PROFILE_COLUMNS`` of ``customer_profile_wide`` chosen by the row's as-of date."""
    dates = sorted(set(as_of_dates))
    per_date = {
        "live_accounts": "_live{j}",
        "closed_loans": "_closed{j}",
        **{f"dpd_m{i}": f"_dpd{{j}}_{i}" for i in range(months)},
        "emi_paid": "_emi{j}",
        "max_overdue_days": "_mod{j}",
    }
    out = {}
    for name, pattern in per_date.items():
        if len(dates) == 1:
            out[name] = F.col(pattern.format(j=0))
            continue
        expr = None
        for j, d in enumerate(dates):
            expr = (F.when if expr is None else expr.when)(F.col(as_of) == F.lit(d), F.col(pattern.format(j=j)))
        out[name] = expr
    for flag in ("writeoff_hit", "otr_hit", "dls_hit"):
        out[flag] = F.col(flag)
    return out


def customer_profile(
    snapshots: DataFrame,
    accounts: DataFrame,
    writeoffs: DataFrame,
    otr: DataFrame,
    dls: DataFrame,
    as_of_dates: Sequence[date],
    months: int = 3,
    keep_null_urn: bool = False,
) -> DataFrame:
    """``customer_profile_wide`` as one row per (urn, as_of) with ``PROFILE_COLUMNS``.

    The counts are NULL when the customer has no such row.
    """
    dates = sorted(set(as_of_dates))
    wide = customer_profile_wide(snapshots, accounts, writeoffs, otr, dls, dates, months, keep_null_urn)
    rows = F.array(*[F.struct(F.lit(d).alias("as_of")) for d in dates])
    picks = profile_columns(dates, months)
    return wide.select("*", F.inline(rows)).select("urn", "as_of", *[picks[c].alias(c) for c in PROFILE_COLUMNS])


# ------------------------------------------------------------------ snapshot quality and risk


def snapshot_status_profile(snapshots: DataFrame) -> DataFrame:
    """Status spellings per snapshot, with how the live-account rule classes each."""
    return (
        snapshots.groupBy("snapshot_date", "account_status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("live", is_live_status("account_status"))
    )


def snapshot_duplicates(snapshots: DataFrame) -> DataFrame:
    """Accounts with more than one row in a snapshot, and whether the copies are identical.

    Copies are identical when the least and the greatest row, compared column by column, are equal, NULLs included.
    """
    row = F.struct(*snapshots.columns)
    per_key = snapshots.groupBy("snapshot_date", "account_no").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).eqNullSafe(F.max(row)).alias("identical")
    )
    return per_key.where(F.col("copies") > 1)


def loan_closure_gaps(accounts: DataFrame, as_of: date) -> DataFrame:
    """Loans whose closure fields disagree, with the first issue that applies."""
    closed, cdate = F.col("account_closed"), F.col("closed_date")
    issue = (
        F.when((closed == 1) & cdate.isNull(), F.lit("closed_without_date"))
        .when((closed == 0) & cdate.isNotNull(), F.lit("date_without_close"))
        .when(cdate < F.col("disbursed_date"), F.lit("closed_before_disbursal"))
        .when((closed == 0) & (F.col("maturity_date") < F.lit(as_of)), F.lit("open_past_maturity"))
    )
    return accounts.select("account_no", "urn", issue.alias("issue")).where(F.col("issue").isNotNull())


def dpd_bucket_migration(snapshots: DataFrame) -> DataFrame:
    """Roll-rate matrix between consecutive snapshot dates.

    The rows are hash-partitioned on ``account_no`` once; de-duplication and
    the per-account ``lead`` over dates both reuse that partitioning, so the
    whole matrix costs one shuffle of the snapshot rows and one of the small
    matrix.  An account with no row on the next snapshot date moves to 'gone'.
    """
    successor = next_snapshot_date(snapshot_dates(snapshots))
    rows = (
        snapshots.where(F.col("snapshot_date").isNotNull())
        .select("account_no", "snapshot_date", "overdue_days")
        .repartition("account_no")
        .dropDuplicates(["account_no", "snapshot_date"])
    )
    w = Window.partitionBy("account_no").orderBy("snapshot_date")
    moves = rows.select(
        F.col("snapshot_date").alias("from_date"),
        dpd_bucket("overdue_days").alias("from_bucket"),
        successor.alias("next_date"),
        F.lead("snapshot_date").over(w).alias("lead_date"),
        F.lead("overdue_days").over(w).alias("lead_days"),
    ).where(F.col("next_date").isNotNull())
    to_bucket = F.when(F.col("lead_date") == F.col("next_date"), dpd_bucket("lead_days")).otherwise(F.lit("gone"))
    matrix = moves.groupBy("from_date", "from_bucket", to_bucket.alias("to_bucket")).agg(
        F.count(F.lit(1)).alias("accounts")
    )
    total = F.sum("accounts").over(Window.partitionBy("from_date", "from_bucket"))
    return matrix.withColumn("share", F.col("accounts") / total)


def portfolio_at_risk(snapshots: DataFrame, accounts: DataFrame, days: int = 30) -> DataFrame:
    """Share of outstanding principal more than ``days`` past due, per snapshot and branch."""
    # One exchange on account_no serves both the de-duplication and the join to the loan book.
    # The status is reduced to a flag first, so the de-duplication stays a hash aggregate.
    rows = (
        snapshots.select(
            "snapshot_date",
            "account_no",
            mentions_close("account_status").alias("_closed"),
            "overdue_days",
            "principal_outstanding",
        )
        .repartition("account_no")
        .dropDuplicates(["snapshot_date", "account_no"])
        .where(~F.col("_closed"))
    )
    joined = rows.join(accounts.select("account_no", "branch_code"), "account_no")
    agg = joined.groupBy("snapshot_date", "branch_code").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("principal_outstanding").alias("outstanding"),
        F.coalesce(
            F.sum(F.when(F.col("overdue_days") > days, F.col("principal_outstanding"))),
            F.lit(0).cast("decimal(28,2)"),
        ).alias("at_risk"),
    )
    par = F.when(F.col("outstanding") != 0, F.col("at_risk").cast("double") / F.col("outstanding").cast("double"))
    return agg.withColumn("par30", par)


def approx_distinct_borrowers(snapshots: DataFrame, accounts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct borrowers per snapshot and branch (HyperLogLog++), exact row count."""
    joined = snapshots.select("snapshot_date", "account_no", "urn").join(
        accounts.select("account_no", "branch_code"), "account_no"
    )
    return joined.groupBy("snapshot_date", "branch_code").agg(
        F.approx_count_distinct("urn", rsd).alias("borrowers"), F.count(F.lit(1)).alias("rows")
    )


def heavy_customers(snapshots: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers (NULL urn as its own value) holding at least ``min_share`` of the latest snapshot's rows.

    Counts are exact: the grouped counts shrink to one row per customer before
    the exchange, and only the few heavy rows survive the share filter.  The
    latest date is fetched first, so only its rows are read.
    """
    latest = snapshots.agg(F.max("snapshot_date")).first()[0]
    rows = snapshots.where(F.col("snapshot_date") == F.lit(latest))
    counts = rows.groupBy("urn").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(rows.count() * min_share))
