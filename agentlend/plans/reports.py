"""Single-operator views and data-quality reports over the input tables.

Each ``*_job`` reads the tables it needs from a folder and runs one operator
with the standing run parameters (as-of date 2023-10-24).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlend.functions.columns import gtv_average
from agentlend.functions.periods import month_labels_for, period_rows
from agentlend.operators import identity, loans, sales
from agentlend.operators.roster import agent_roster, agent_vintage
from agentlend.policy import DEFAULT_AS_OF, EligibilityPolicy
from agentlend.sources.tables import ACCOUNTS, AGENTS, DLS, OTR, SNAPSHOTS, TXNS, WRITEOFFS, read_table
from agentlend.sources.workspace import run_folder


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


# ---------------------------------------------------------------- stage-one building blocks


def agent_vintage_job(spark: SparkSession, tables: str) -> DataFrame:
    """Vintage day count, three-month bucket and six-month flag per roster agent."""
    return agent_vintage(_t(spark, tables, AGENTS), DEFAULT_AS_OF)


def monthly_gtv_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sales per agent for Oct-23, Sep-23 and Aug-23."""
    return sales.monthly_gtv(_t(spark, tables, TXNS), DEFAULT_AS_OF)


def gtv_qualified_agents(agents: DataFrame, txns: DataFrame, as_of, policy: EligibilityPolicy = EligibilityPolicy()):
    """Roster agents with three months' vintage and a three-month sales average at the threshold."""
    roster = agent_roster(agents, as_of, policy)
    # An agent without sales in these months stays below the threshold, so no other month is read.
    recent = txns.where(F.col("year_date").isin(*month_labels_for(as_of, policy.gtv_months)))
    gtv = sales.monthly_gtv(recent, as_of, policy.gtv_months)
    cols = [f"gtv_m{i}" for i in reversed(range(policy.gtv_months))]
    days = F.datediff(F.lit(as_of), F.col("onboard_date")) / F.lit(policy.days_per_month)
    return (
        roster.join(gtv, "user_key")
        .withColumn("gtv_avg", gtv_average(cols))
        .where((days >= F.lit(float(policy.vintage_months))) & (F.col("gtv_avg") >= F.lit(float(policy.gtv_threshold))))
        .select("user_key", "branch_code", "urn", "onboard_date", *cols, "gtv_avg")
    )


def gtv_qualified_agents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Roster agents with three months' vintage and a three-month sales average of at least 25000."""
    return gtv_qualified_agents(_t(spark, tables, AGENTS), _t(spark, tables, TXNS), DEFAULT_AS_OF)


def live_account_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Live loan rows per customer on 2023-10-24."""
    return loans.live_account_count(_t(spark, tables, SNAPSHOTS), DEFAULT_AS_OF)


def closed_loan_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Loans per customer closed on or before 2023-10-24."""
    return loans.closed_loan_count(_t(spark, tables, ACCOUNTS), DEFAULT_AS_OF)


def monthly_max_dpd_job(spark: SparkSession, tables: str) -> DataFrame:
    """Worst days past due per customer on the three period ends of 2023-10-24."""
    return loans.monthly_max_dpd(_t(spark, tables, SNAPSHOTS), DEFAULT_AS_OF)


def repayment_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Fewest instalments paid and worst overdue spell per customer on 2023-10-24."""
    return loans.repayment_stats(_t(spark, tables, SNAPSHOTS), DEFAULT_AS_OF)


def writeoff_flags_job(spark: SparkSession, tables: str) -> DataFrame:
    """Customers with a write-off not written back."""
    return loans.writeoff_flags(_t(spark, tables, WRITEOFFS))


def otr_flags_job(spark: SparkSession, tables: str) -> DataFrame:
    """Customers with a one-time restructured loan."""
    return loans.otr_flags(_t(spark, tables, OTR))


def dls_flags_job(spark: SparkSession, tables: str) -> DataFrame:
    """Customers on the exclusion list, once each."""
    return loans.dls_flags(_t(spark, tables, DLS))


def snapshot_window_job(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot rows of the three period ends of 2023-10-24."""
    return loans.snapshot_window(_t(spark, tables, SNAPSHOTS), DEFAULT_AS_OF)


def snapshot_completeness_job(spark: SparkSession, tables: str) -> DataFrame:
    """Row counts of the three snapshots a 2023-10-24 run needs."""
    return loans.snapshot_completeness(_t(spark, tables, SNAPSHOTS), DEFAULT_AS_OF)


def _periods_of_snapshot_dates(spark, tables) -> DataFrame:
    dates = _t(spark, tables, SNAPSHOTS).select("snapshot_date").distinct()
    return dates.select("snapshot_date", F.inline(period_rows(F.col("snapshot_date"))))


def month_labels_job(spark: SparkSession, tables: str) -> DataFrame:
    """The three month labels of every snapshot date."""
    return _periods_of_snapshot_dates(spark, tables).select("snapshot_date", "offset", "month_label")


def period_bounds_job(spark: SparkSession, tables: str) -> DataFrame:
    """The three periods (start, end, day label) of every snapshot date."""
    return _periods_of_snapshot_dates(spark, tables).select(
        "snapshot_date", "offset", "period_start", "period_end", "end_label"
    )


# ---------------------------------------------------------------- data quality


def roster_quality_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of roster rows with missing keys, shared phones or customer numbers, and bad approval dates."""
    return identity.roster_quality_report(_t(spark, tables, AGENTS), DEFAULT_AS_OF)


def shared_mobile_agents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Agents whose mobile number is held by two or more agents."""
    return identity.shared_mobile_agents(_t(spark, tables, AGENTS))


def agent_identity_clusters_job(spark: SparkSession, tables: str) -> DataFrame:
    """Agents linked through shared mobile or customer numbers, grouped into clusters."""
    return identity.identity_clusters(_t(spark, tables, AGENTS), run_folder(spark, "agent_identity_clusters"))


def txn_dedup_job(spark: SparkSession, tables: str) -> DataFrame:
    """The sales feed with each transaction once."""
    return sales.txn_dedup(_t(spark, tables, TXNS))


def late_txns_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sales rows posted after their label month ended, with days late."""
    return sales.late_txns(_t(spark, tables, TXNS))


def orphan_txns_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sales volume of agent keys missing from the roster."""
    return sales.orphan_txns(_t(spark, tables, TXNS), _t(spark, tables, AGENTS))


def snapshot_status_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    """Status spellings per snapshot and how the live rule classes them."""
    return loans.snapshot_status_profile(_t(spark, tables, SNAPSHOTS))


def snapshot_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts repeated within a snapshot, and whether the copies are identical."""
    return loans.snapshot_duplicates(_t(spark, tables, SNAPSHOTS))


def loan_closure_gaps_job(spark: SparkSession, tables: str) -> DataFrame:
    """Loans whose closure fields disagree, with the first issue found."""
    return loans.loan_closure_gaps(_t(spark, tables, ACCOUNTS), DEFAULT_AS_OF)


def exclusion_list_overlap(writeoffs: DataFrame, otr: DataFrame, dls: DataFrame, agents: DataFrame) -> DataFrame:
    """Per exclusion source: raw rows, distinct flagged customers, and roster agents flagged.

    All lists and the roster are stacked and grouped by customer once.  Rows without a customer number count as raw rows only.
    """
    flagged = {"writeoff": (writeoffs, F.col("written_back_status") == 0), "otr": (otr, F.lit(True)), "dls": (dls, F.lit(True))}
    rows = agents.select("urn", F.lit("agents").alias("list"), F.lit(False).alias("flagged"))
    for name, (listed, flag) in flagged.items():
        rows = rows.unionByName(listed.select("urn", F.lit(name).alias("list"), flag.alias("flagged")))
    of = F.col("list")
    customers = rows.groupBy("urn").agg(
        F.count_if(of == "agents").alias("agents"),
        *[F.count_if(of == name).alias(f"{name}_rows") for name in flagged],
        *[F.count_if((of == name) & F.col("flagged")).alias(f"{name}_flags") for name in flagged],
    )
    total = lambda value: F.coalesce(F.sum(value), F.lit(0).cast("bigint"))
    sums = []
    for name in flagged:
        hit = F.col("urn").isNotNull() & (F.col(f"{name}_flags") > 0)
        sums.append(
            F.struct(
                F.lit(name).alias("list"),
                total(F.col(f"{name}_rows")).alias("raw_rows"),
                total(F.when(hit, F.lit(1))).alias("customers"),
                total(F.when(hit, F.col("agents"))).alias("agents"),
            )
        )
    return customers.agg(F.array(*sums).alias("lists")).select(F.inline("lists"))


def exclusion_list_overlap_job(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows, flagged customers and flagged roster agents per exclusion list."""
    return exclusion_list_overlap(
        _t(spark, tables, WRITEOFFS), _t(spark, tables, OTR), _t(spark, tables, DLS), _t(spark, tables, AGENTS)
    )


def writeoff_recovery_summary(writeoffs: DataFrame) -> DataFrame:
    """Written-off amounts and write-backs per fiscal year and month, one row per write-off."""
    status = F.col("written_back_status")
    return (
        writeoffs.dropDuplicates(["writeoff_ref"])
        .groupBy("fiscal_year", F.trunc("writeoff_date", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("writeoffs"),
            F.sum("writeoff_amount").alias("amount"),
            F.count(F.when(status == 1, F.lit(1))).alias("written_back"),
            F.count(F.when(status.isNull(), F.lit(1))).alias("unknown_status"),
            F.coalesce(F.sum(F.when(status == 0, F.col("writeoff_amount"))), F.lit(0).cast("decimal(28,2)")).alias(
                "open_amount"
            ),
        )
    )


def writeoff_recovery_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write-offs and write-backs per fiscal year and month."""
    return writeoff_recovery_summary(_t(spark, tables, WRITEOFFS))


# ---------------------------------------------------------------- portfolio analytics


def gtv_rolling_3m_job(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly sales per agent with a trailing three-month average, through Oct-23."""
    return sales.gtv_rolling_3m(_t(spark, tables, TXNS), DEFAULT_AS_OF)


def branch_monthly_gtv_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sales per branch and month with row counts, active agents and the largest agent total."""
    return sales.branch_monthly_gtv(_t(spark, tables, TXNS), _t(spark, tables, AGENTS))


def onboarding_cohort_gtv_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sales by onboarding cohort month and months since onboarding."""
    return sales.onboarding_cohort_gtv(_t(spark, tables, AGENTS), _t(spark, tables, TXNS))


def top_branches_by_gtv_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ten branches with the largest Oct-23 sales."""
    return sales.top_branches_by_gtv(_t(spark, tables, TXNS), _t(spark, tables, AGENTS), DEFAULT_AS_OF)


def dpd_bucket_migration_job(spark: SparkSession, tables: str) -> DataFrame:
    """Roll-rate matrix of accounts between DPD buckets from one snapshot to the next."""
    return loans.dpd_bucket_migration(_t(spark, tables, SNAPSHOTS))


def portfolio_at_risk_job(spark: SparkSession, tables: str) -> DataFrame:
    """Share of outstanding principal more than 30 days past due per snapshot and branch."""
    return loans.portfolio_at_risk(_t(spark, tables, SNAPSHOTS), _t(spark, tables, ACCOUNTS))


def approx_distinct_borrowers_job(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct borrowers per snapshot and branch."""
    return loans.approx_distinct_borrowers(_t(spark, tables, SNAPSHOTS), _t(spark, tables, ACCOUNTS))


def gtv_quantiles_by_branch_job(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of agent-month sales per branch and month."""
    return sales.gtv_quantiles_by_branch(_t(spark, tables, TXNS), _t(spark, tables, AGENTS))


def approx_heavy_customers_job(spark: SparkSession, tables: str) -> DataFrame:
    """Customers holding at least 1% of the latest snapshot's rows."""
    return loans.heavy_customers(_t(spark, tables, SNAPSHOTS))
