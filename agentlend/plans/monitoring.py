"""Follow-up on screening: trials of other thresholds, what became of screened agents, and checks of the feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlend.functions.columns import YES, gtv_flag, is_live_status
from agentlend.operators import bureau as bu
from agentlend.operators import lateness, monitoring, sales
from agentlend.operators.features import agent_features, features_by_date
from agentlend.operators.joins import left_join_keyed, left_join_on_columns
from agentlend.operators.loans import require_snapshots, supported_as_of_dates
from agentlend.operators.monitoring import nearest_match
from agentlend.operators.rules import RULE_NAMES, rule_columns, with_rule_flags
from agentlend.plans.bureau import read_candidates
from agentlend.plans.reports import gtv_qualified_agents
from agentlend.policy import DEFAULT_AS_OF, BureauPolicy, EligibilityPolicy
from agentlend.sources.files import stage_export
from agentlend.sources.tables import ACCOUNTS, AGENTS, BUREAU, DLS, OFFERS, OTR, SNAPSHOTS, TXNS, WRITEOFFS, LoanBook, read_table
from agentlend.sources.workspace import run_folder

SCREENING_DATE = date(2023, 10, 31)


def policy_what_if(
    book: LoanBook,
    extract: DataFrame,
    as_of: date,
    min_gtv: Sequence[int] = (15000, 20000, 25000, 30000),
    min_emi: Sequence[int] = (6, 9, 12),
    max_overdue: Sequence[int] = (0, 30, 60),
    policy: EligibilityPolicy = EligibilityPolicy(),
    bureau_policy: BureauPolicy = BureauPolicy(),
) -> DataFrame:
    """Agents eligible and past the bureau screen under every combination of three thresholds.

    The features are computed once; one aggregate counts all combinations.
    """
    require_snapshots(book.snapshots, [as_of], policy.gtv_months)
    clean, _ = bu.bureau_ingest(extract)
    summary = bu.truncate_amounts(bu.bureau_summary(clean))
    rows = left_join_on_columns(agent_features(book, as_of, policy), summary, "mobile_number", "applicant_id")
    fails = F.lit(False)
    for rule in bu.bureau_rule_columns(bureau_policy).values():
        fails = fails | rule
    rows = rows.withColumn("_clean", F.col("applicant_id").isNotNull() & ~fails)
    counts, lines = [], []
    for i, (gtv, emi, overdue) in enumerate(product(min_gtv, min_emi, max_overdue)):
        rules = rule_columns(replace(policy, min_emi_paid=emi, max_overdue_days=overdue))
        rules["gtv"] = F.coalesce(gtv_flag("gtv_avg", gtv) == YES, F.lit(False))
        passed = F.lit(True)
        for rule in rules.values():
            passed = passed & rule
        counts += [F.count(F.when(passed, 1)).alias(f"_e{i}"), F.count(F.when(passed & F.col("_clean"), 1)).alias(f"_s{i}")]
        lines.append(
            F.struct(
                F.lit(gtv).alias("min_gtv"),
                F.lit(emi).alias("min_emi"),
                F.lit(overdue).alias("max_overdue"),
                F.col(f"_e{i}").alias("eligible"),
                F.col(f"_s{i}").alias("screened"),
            )
        )
    return rows.agg(*counts).select(F.inline(F.array(*lines)))


def _last_seen(snapshots: DataFrame, late_days: int) -> DataFrame:
    """Per urn, the last date with a known overdue figure and the last late date."""
    return (
        snapshots.where(F.col("urn").isNotNull() & F.col("overdue_days").isNotNull())
        .groupBy("urn")
        .agg(
            F.max("snapshot_date").alias("_seen"),
            F.max(F.when(F.col("overdue_days") > late_days, F.col("snapshot_date"))).alias("_late"),
        )
    )


def rule_backtest(book: LoanBook, policy: EligibilityPolicy = EligibilityPolicy(), late_days: int = 30) -> DataFrame:
    """Per as-of date and group of agents, how many were later seen in the loan book and how many fell behind.

    The groups are the whole roster, the eligible agents, and those failing each
    rule.  Of every customer only the last date with a known overdue figure and
    the last late date matter, so the work does not grow with the number of dates.
    """
    last = book.snapshots.agg(F.max("snapshot_date")).first()[0]
    dates = [d for d in supported_as_of_dates(book.snapshots, policy.gtv_months) if d < last]
    spark = book.agents.sparkSession
    if not dates:
        return spark.createDataFrame(
            [], "as_of date, agent_group string, agents bigint, followed bigint, late bigint, late_share double"
        )
    seen = _last_seen(book.snapshots, late_days)
    flags = with_rule_flags(features_by_date(book, dates, policy), policy)
    rows = left_join_keyed(flags.select("as_of", "urn", "eligible", *[f"ok_{r}" for r in RULE_NAMES]), seen, ["urn"], "urn")
    groups = {"roster": F.lit(True), "eligible": F.col("eligible"), **{r: ~F.col(f"ok_{r}") for r in RULE_NAMES}}
    measures = {"agents": F.lit(True), "followed": F.col("_seen") > F.col("as_of"), "late": F.col("_late") > F.col("as_of")}
    counted = rows.groupBy("as_of").agg(
        *[F.count(F.when(member & hit, 1)).alias(f"_{g}_{m}") for g, member in groups.items() for m, hit in measures.items()]
    )
    lines = F.array(
        *[
            F.struct(
                F.lit(g).alias("agent_group"), *[F.coalesce(F.col(f"_{g}_{m}"), F.lit(0).cast("long")).alias(m) for m in measures]
            )
            for g in groups
        ]
    )
    every_date = spark.createDataFrame([(d,) for d in dates], "as_of date")
    return (
        every_date.join(counted, "as_of", "left")
        .select("as_of", F.inline(lines))
        .withColumn("late_share", F.when(F.col("followed") > 0, F.col("late") / F.col("followed")))
    )


def rule_effect_matched(
    book: LoanBook, as_of: date, policy: EligibilityPolicy = EligibilityPolicy(), late_days: int = 30
) -> DataFrame:
    """Per rule, how many of the agents it rejects fell behind later, beside agents it passes who borrow alike.

    Only agents seen in the loan book after ``as_of`` take part.  Alike means as many live loans and the nearest
    principal, at most a tenth apart.
    """
    require_snapshots(book.snapshots, [as_of], policy.gtv_months)
    live = is_live_status("account_status")
    loans = book.snapshots.where((F.col("snapshot_date") == F.lit(as_of)) & F.col("urn").isNotNull()).groupBy("urn").agg(
        F.count_if(live).alias("_live"), F.sum(F.when(live, F.col("principal_outstanding"))).alias("_owed")
    )
    flags = with_rule_flags(agent_features(book, as_of, policy), policy).select("user_key", "urn", *[f"ok_{r}" for r in RULE_NAMES])
    followed = flags.where("urn IS NOT NULL").join(_last_seen(book.snapshots, late_days).where(F.col("_seen") > F.lit(as_of)), "urn")
    agents = followed.join(loans, "urn", "left").select(
        "user_key",
        "urn",
        F.coalesce(F.col("_late") > F.lit(as_of), F.lit(False)).alias("late"),
        F.coalesce("_live", F.lit(0)).alias("live"),
        F.coalesce("_owed", F.lit(0)).cast("decimal(28,2)").alias("amount"),
        F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"ok_{r}").alias("ok")) for r in RULE_NAMES])),
    )
    share = lambda late: F.avg(F.when(F.col("match").isNotNull(), late.cast("double")))
    found = nearest_match(agents, ["rule", "live"]).groupBy("rule").agg(
        F.count(F.lit(1)).alias("failing"),
        F.count("match").alias("matched"),
        share(F.col("late")).alias("late_share"),
        share(F.col("match.late")).alias("match_late_share"),
    )
    every_rule = book.agents.sparkSession.createDataFrame([(r,) for r in RULE_NAMES], "rule string")
    none = F.lit(0).cast("bigint")
    return every_rule.join(found, "rule", "left").select(
        "rule", F.coalesce("failing", none).alias("failing"), F.coalesce("matched", none).alias("matched"), "late_share", "match_late_share"
    )


def missing_urn_recheck(book: LoanBook, candidates: DataFrame, as_of: date, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Agents without a customer number whose mobile number leads to one, and the rules they fail with it.

    An agent without a number matches no loan and so passes every loan rule; it was eligible if its vintage and
    sales were good enough.  Numbers that lead to several customers are left out.
    """
    require_snapshots(book.snapshots, [as_of], policy.gtv_months)
    owners = (
        candidates.where(F.col("mobile_number").isNotNull() & F.col("urn").isNotNull())
        .groupBy("mobile_number")
        .agg(F.min("urn").alias("_urn"), F.max("urn").alias("_other"))
        .where(F.col("_urn") == F.col("_other"))
        .select("mobile_number", "_urn")
    )
    lacking = book.agents.where(F.col("urn").isNull()).join(owners, "mobile_number")
    found = lacking.withColumn("urn", F.col("_urn")).select(*book.agents.columns)
    flags = with_rule_flags(agent_features(replace(book, agents=found), as_of, policy), policy)
    return flags.select(
        "user_key",
        "mobile_number",
        F.col("urn").alias("recovered_urn"),
        (F.col("ok_vintage") & F.col("ok_gtv")).alias("was_eligible"),
        F.array_compact(F.array(*[F.when(~F.col(f"ok_{r}"), F.lit(r)) for r in RULE_NAMES])).alias("failed_rules"),
    )


# ---------------------------------------------------------------- jobs over a folder of tables


def policy_what_if_job(spark: SparkSession, tables: str) -> DataFrame:
    """Eligible and screened agents under 36 combinations of thresholds as of 2023-10-24."""
    return policy_what_if(LoanBook.read(spark, tables), read_table(spark, tables, BUREAU), DEFAULT_AS_OF)


def rule_backtest_job(spark: SparkSession, tables: str) -> DataFrame:
    """What became of the agents that each rule passed or rejected at earlier month ends."""
    return rule_backtest(LoanBook.read(spark, tables))


def offer_withdrawals_job(spark: SparkSession, tables: str) -> DataFrame:
    """Customers of the latest offer run whose offers should be withdrawn as of 2023-10-24."""
    return monitoring.offer_withdrawals(
        *[read_table(spark, tables, name) for name in (OFFERS, SNAPSHOTS, WRITEOFFS, OTR, DLS)], DEFAULT_AS_OF
    )


def snapshot_regressions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Loans whose running totals fall from one snapshot to a later one."""
    return monitoring.snapshot_regressions(read_table(spark, tables, SNAPSHOTS))


def stale_tradelines_job(spark: SparkSession, tables: str) -> DataFrame:
    """Bureau rows reported over 15 days before the screening of 2023-10-31; unreadable dates are set aside."""
    stale, unreadable = monitoring.stale_tradelines(read_table(spark, tables, BUREAU), SCREENING_DATE)
    stage_export(unreadable, f"{run_folder(spark, 'stale_tradelines')}/unreadable_dates")
    return stale


def rule_effect_job(spark: SparkSession, tables: str) -> DataFrame:
    """What each rule tells about later lateness beyond what the agents borrow, as of 2023-06-30."""
    return rule_effect_matched(LoanBook.read(spark, tables), date(2023, 6, 30))


def missing_urn_recheck_job(spark: SparkSession, tables: str) -> DataFrame:
    """Agents whose missing customer number the screening list holds, judged again as of 2023-10-24."""
    return missing_urn_recheck(LoanBook.read(spark, tables), read_candidates(spark, tables), DEFAULT_AS_OF)


def offer_outcomes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every published offer with the loans that followed within 60 days."""
    return monitoring.offer_outcomes(*[read_table(spark, tables, name) for name in (OFFERS, ACCOUNTS, SNAPSHOTS)])


def risk_scores_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each borrower's chance, as of 2023-09-30, of being over 30 days late at the next snapshot."""
    return lateness.risk_scores(read_table(spark, tables, SNAPSHOTS), date(2023, 9, 30))


def first_lateness_job(spark: SparkSession, tables: str) -> DataFrame:
    """How long loans stay on time, by product and quarter of disbursal."""
    return lateness.first_lateness_survival(read_table(spark, tables, SNAPSHOTS), read_table(spark, tables, ACCOUNTS))


def writeoff_forecast_job(spark: SparkSession, tables: str) -> DataFrame:
    """How much of today's loans will end written off, by product and overdue state."""
    return lateness.writeoff_forecast(read_table(spark, tables, SNAPSHOTS), read_table(spark, tables, ACCOUNTS))


def part_month_projection_job(spark: SparkSession, tables: str) -> DataFrame:
    """Agents' sales of October 2023 as known on the 24th and as they will stand."""
    return sales.part_month_projection(read_table(spark, tables, TXNS), DEFAULT_AS_OF)


def sales_jumps_job(spark: SparkSession, tables: str) -> DataFrame:
    """Agents who pass the sales rule as of 2023-10-24 after a sudden jump."""
    txns = read_table(spark, tables, TXNS)
    return sales.sales_jumps(txns, gtv_qualified_agents(read_table(spark, tables, AGENTS), txns, DEFAULT_AS_OF), DEFAULT_AS_OF)


def mistyped_mobiles_job(spark: SparkSession, tables: str) -> DataFrame:
    """Bureau applicants that candidates without a record may be, but for one mistake in the mobile number."""
    candidates, agents = read_candidates(spark, tables), read_table(spark, tables, AGENTS)
    clean, _ = bu.bureau_ingest(read_table(spark, tables, BUREAU))
    summary = bu.bureau_summary(clean)
    taken = candidates.select("mobile_number").union(agents.select("mobile_number"))
    return bu.mistyped_mobiles(bu.bureau_unmatched(candidates, summary), summary, taken)


def double_reports_job(spark: SparkSession, tables: str) -> DataFrame:
    """Applicants whose totals hold loans that two bureau members report."""
    return bu.double_reports(read_table(spark, tables, BUREAU))
