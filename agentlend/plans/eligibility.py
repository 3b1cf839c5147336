"""Stage one (eligibility) and the reports built on it.

``eligibility_run`` is the stage as a job: check the snapshots, build the
feature table, save it as a typed checkpoint, write review copies, and keep
the agents passing all ten rules.  The eligible set is derived from the saved
checkpoint, so the feature plan runs once however many outputs follow.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlend.operators import bureau as bu
from agentlend.operators.joins import left_join_on_columns
from agentlend.operators.features import FEATURE_COLUMNS, agent_features, features_by_date
from agentlend.operators.loans import live_account_count, require_snapshots, supported_as_of_dates
from agentlend.operators.roster import agent_roster
from agentlend.operators.rules import (
    RULE_NAMES,
    all_rules,
    eligibility_filter,
    rejection_reason_counts,
    with_rule_flags,
)
from agentlend.operators.sampling import audit_sample
from agentlend.policy import DEFAULT_AS_OF, BureauPolicy, EligibilityPolicy
from agentlend.sources.files import load_feature_checkpoint, save_feature_checkpoint, stage_export
from agentlend.sources.tables import BUREAU, LoanBook, read_table
from agentlend.sources.workspace import cut_lineage, run_folder, table_location

SCREEN_COLUMNS = (*FEATURE_COLUMNS, "applicant_id", *bu.AMOUNT_FIELDS, "total_writeoff")


def eligibility_run(
    book: LoanBook,
    as_of: date,
    policy: EligibilityPolicy = EligibilityPolicy(),
    review_dir: str | None = None,
    checkpoint_root: str | None = None,
) -> DataFrame:
    """Eligible agents as of ``as_of``: the feature rows passing every rule.

    Fails with ``MissingSnapshotError`` before any work when a required
    snapshot is absent.  With ``checkpoint_root`` the unfiltered feature table
    is saved there (superseding an earlier save for the same date) and the
    rules run on the saved copy; with ``review_dir`` the live-account counts and
    the eligible agents are written there for review.
    """
    require_snapshots(book.snapshots, [as_of], policy.gtv_months)
    features = agent_features(book, as_of, policy)
    if checkpoint_root is not None:
        features = book.agents.sparkSession.read.parquet(save_feature_checkpoint(features, checkpoint_root, as_of))
    eligible = eligibility_filter(features, policy)
    if review_dir is not None:
        stage_export(live_account_count(book.snapshots, as_of), f"{review_dir}/live_accounts")
        path = stage_export(eligible, f"{review_dir}/eligible_agents")
        eligible = eligible.sparkSession.read.parquet(path)
    return eligible


def screen_candidates(
    candidates: DataFrame, summary: DataFrame, policy: BureauPolicy = BureauPolicy()
) -> DataFrame:
    """Candidates joined to their bureau totals, truncated and filtered by the bureau rules."""
    return bu.bureau_filter(bu.bureau_screen(candidates, summary), policy)


def screened_agents(
    book: LoanBook,
    extract: DataFrame,
    as_of: date,
    policy: EligibilityPolicy = EligibilityPolicy(),
    bureau_policy: BureauPolicy = BureauPolicy(),
    review_dir: str | None = None,
    checkpoint_root: str | None = None,
) -> DataFrame:
    """Stages one and two chained: eligible agents that also pass the bureau screen."""
    eligible = eligibility_run(book, as_of, policy, review_dir, checkpoint_root)
    clean, _ = bu.bureau_ingest(extract)
    return screen_candidates(eligible, bu.bureau_summary(clean), bureau_policy).select(*SCREEN_COLUMNS)


def _rule_flags(book: LoanBook, as_of: date, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Features with rule outcomes; stops when a loan snapshot they need is missing."""
    require_snapshots(book.snapshots, [as_of], policy.gtv_months)
    return with_rule_flags(agent_features(book, as_of, policy), policy)


def eligibility_rule_flags(
    book: LoanBook, as_of: date, policy: EligibilityPolicy = EligibilityPolicy()
) -> DataFrame:
    """Per roster agent, which of the ten rules pass, and whether all do."""
    flags = _rule_flags(book, as_of, policy)
    return flags.select("user_key", "branch_code", *[f"ok_{r}" for r in RULE_NAMES], "eligible")


def _with_bureau(flags: DataFrame, extract: DataFrame, bureau_policy: BureauPolicy) -> DataFrame:
    """Flag rows plus ``has_bureau`` and ``ok_bureau_<rule>`` from a left join to the bureau totals."""
    clean, _ = bu.bureau_ingest(extract)
    summary = bu.truncate_amounts(bu.bureau_summary(clean))
    joined = left_join_on_columns(flags, summary, "mobile_number", "applicant_id")
    rules = bu.bureau_rule_columns(bureau_policy)
    has = F.col("applicant_id").isNotNull()
    return joined.withColumns(
        {
            "has_bureau": has,
            "ok_bureau_overdue": has & ~rules["fails_overdue"],
            "ok_bureau_recent": has & ~rules["fails_recent_writeoff"],
            "ok_bureau_old": has & ~rules["fails_old_writeoff"],
        }
    )


FUNNEL_STEPS = (
    ("roster", None),
    ("vintage", "ok_vintage"),
    ("sales_average", "ok_gtv"),
    ("instalments_paid", "ok_emi"),
    ("clean_dpd", ("ok_dpd_m0", "ok_dpd_m1", "ok_dpd_m2")),
    ("worst_overdue", "ok_overdue"),
    ("no_writeoff", "ok_writeoff"),
    ("no_otr", "ok_otr"),
    ("not_on_dls", "ok_dls"),
    ("has_bureau_record", "has_bureau"),
    ("no_overdue_amount", "ok_bureau_overdue"),
    ("no_recent_writeoff", "ok_bureau_recent"),
    ("old_writeoff_limit", "ok_bureau_old"),
)


def eligibility_funnel(
    book: LoanBook,
    extract: DataFrame,
    as_of: date,
    policy: EligibilityPolicy = EligibilityPolicy(),
    bureau_policy: BureauPolicy = BureauPolicy(),
) -> DataFrame:
    """Agents left after each cumulative screening step, in one aggregate."""
    rows = _with_bureau(_rule_flags(book, as_of, policy), extract, bureau_policy)
    cond = F.lit(True)
    aggs = []
    for i, (_, cols) in enumerate(FUNNEL_STEPS):
        if cols is not None:
            for c in (cols,) if isinstance(cols, str) else cols:
                cond = cond & F.col(c)
        aggs.append(F.count(F.when(cond, F.lit(1))).alias(f"_s{i}"))
    steps = F.array(
        *[
            F.struct(F.lit(i).alias("step"), F.lit(name).alias("name"), F.col(f"_s{i}").alias("agents"))
            for i, (name, _) in enumerate(FUNNEL_STEPS)
        ]
    )
    return rows.agg(*aggs).select(F.inline(steps))


def agent_screening_outcome(
    book: LoanBook,
    extract: DataFrame,
    as_of: date,
    policy: EligibilityPolicy = EligibilityPolicy(),
    bureau_policy: BureauPolicy = BureauPolicy(),
) -> DataFrame:
    """Per roster agent, the first screening step it fails (NULL when it passes them all).

    The steps are those of the funnel, in order, so the per-agent answers add up
    to the funnel's drops.
    """
    rows = _with_bureau(_rule_flags(book, as_of, policy), extract, bureau_policy)
    first = None
    for name, cols in FUNNEL_STEPS[1:]:
        ok = F.lit(True)
        for c in (cols,) if isinstance(cols, str) else cols:
            ok = ok & F.col(c)
        first = (F.when if first is None else first.when)(~ok, F.lit(name))
    return rows.select("user_key", "branch_code", first.alias("first_failed_step")).withColumn(
        "screened", F.col("first_failed_step").isNull()
    )


def branch_eligibility_summary(
    book: LoanBook,
    extract: DataFrame,
    as_of: date,
    policy: EligibilityPolicy = EligibilityPolicy(),
    bureau_policy: BureauPolicy = BureauPolicy(),
) -> DataFrame:
    """Per branch: roster agents, eligible agents, bureau-screened agents and the eligible share."""
    rows = _with_bureau(_rule_flags(book, as_of, policy), extract, bureau_policy)
    screened = F.col("eligible") & F.col("ok_bureau_overdue") & F.col("ok_bureau_recent") & F.col("ok_bureau_old")
    return (
        rows.groupBy("branch_code")
        .agg(
            F.count(F.lit(1)).alias("roster"),
            F.count(F.when(F.col("eligible"), F.lit(1))).alias("eligible"),
            F.count(F.when(screened, F.lit(1))).alias("screened"),
        )
        .withColumn("eligible_share", F.col("eligible") / F.col("roster"))
    )


def eligibility_backfill(book: LoanBook, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Eligible agents for every as-of date the snapshots support, in one plan.

    The as-of dates are the snapshot dates with all their period ends present.
    All dates are computed together: the roster is expanded per date, and the
    sales and loan facts are each grouped once with one conditional aggregate
    per date, so every table is scanned once however many dates there are.
    """
    dates = supported_as_of_dates(book.snapshots, policy.gtv_months)
    if not dates:
        return book.agents.sparkSession.createDataFrame(
            [], "as_of date, user_key bigint, branch_code string, urn string, gtv_avg double, dpd_m0 bigint"
        )
    features = features_by_date(book, dates, policy)
    return features.where(all_rules(policy)).select("as_of", "user_key", "branch_code", "urn", "gtv_avg", "dpd_m0")


def branch_eligibility_trend(book: LoanBook, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Roster and eligible agents per branch for every month end the snapshots support, in one plan."""
    dates = supported_as_of_dates(book.snapshots, policy.gtv_months)
    if not dates:
        return book.agents.sparkSession.createDataFrame(
            [], "as_of date, branch_code string, roster bigint, eligible bigint, eligible_share double"
        )
    features = features_by_date(book, dates, policy)
    return (
        features.groupBy("as_of", "branch_code")
        .agg(F.count(F.lit(1)).alias("roster"), F.count(F.when(all_rules(policy), F.lit(1))).alias("eligible"))
        .withColumn("eligible_share", F.col("eligible") / F.col("roster"))
    )


def eligibility_change(
    book: LoanBook, before: date, after: date, policy: EligibilityPolicy = EligibilityPolicy()
) -> DataFrame:
    """Agents eligible at exactly one of two dates, and the rules whose outcome changed.

    Both dates come from one feature plan; the comparison is one group-by on
    ``user_key`` (no join).  An agent on only one roster is not eligible at the
    other date and has no rule comparison.
    """
    require_snapshots(book.snapshots, [before, after], policy.gtv_months)
    flags = with_rule_flags(features_by_date(book, [before, after], policy), policy)
    at = {"b": F.col("as_of") == F.lit(before), "a": F.col("as_of") == F.lit(after)}
    aggs = [F.max(F.when(at[s], F.col("eligible"))).alias(f"_e{s}") for s in at]
    aggs += [F.max(F.when(at[s], F.col(f"ok_{r}"))).alias(f"_{s}_{r}") for s in at for r in RULE_NAMES]
    per_agent = flags.groupBy("user_key").agg(*aggs)
    eb = F.coalesce(F.col("_eb"), F.lit(False))
    ea = F.coalesce(F.col("_ea"), F.lit(False))
    both = F.col("_eb").isNotNull() & F.col("_ea").isNotNull()
    changed = F.filter(
        F.array(*[F.when(F.col(f"_b_{r}") != F.col(f"_a_{r}"), F.lit(r)) for r in RULE_NAMES]),
        lambda x: x.isNotNull(),
    )
    return per_agent.where(eb != ea).select(
        "user_key",
        F.when(ea, F.lit("gained")).otherwise(F.lit("lost")).alias("change"),
        F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("rules_changed"),
    )


# ---------------------------------------------------------------- jobs over a folder of tables


def _checkpoint_root(spark: SparkSession, tables: str) -> str:
    return table_location(spark, "feature_checkpoint", tables)


def agent_roster_job(spark: SparkSession, tables: str) -> DataFrame:
    """Agents at or above the key floor approved between 2021-04-01 and 2023-10-24, six columns."""
    return agent_roster(LoanBook.read(spark, tables).agents, DEFAULT_AS_OF)


def agent_features_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 24-column feature table as of 2023-10-24, one row per roster agent."""
    return agent_features(LoanBook.read(spark, tables), DEFAULT_AS_OF)


def eligibility_run_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stage one as of 2023-10-24: snapshot check, feature checkpoint, review copies; returns eligible agents."""
    return eligibility_run(
        LoanBook.read(spark, tables),
        DEFAULT_AS_OF,
        review_dir=run_folder(spark, "eligibility_run"),
        checkpoint_root=_checkpoint_root(spark, tables),
    )


def feature_checkpoint_reload_job(spark: SparkSession, tables: str) -> DataFrame:
    """Saves the feature table of 2023-10-24 as typed Parquet and returns the rows read back."""
    root = _checkpoint_root(spark, tables)
    save_feature_checkpoint(agent_features(LoanBook.read(spark, tables), DEFAULT_AS_OF), root, DEFAULT_AS_OF)
    return load_feature_checkpoint(spark, root, DEFAULT_AS_OF)


def screened_agents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Eligible agents as of 2023-10-24 that also pass the bureau screen."""
    return screened_agents(LoanBook.read(spark, tables), read_table(spark, tables, BUREAU), DEFAULT_AS_OF)


def eligibility_rule_flags_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pass/fail of each of the ten rules for every roster agent as of 2023-10-24."""
    return eligibility_rule_flags(LoanBook.read(spark, tables), DEFAULT_AS_OF)


def rejection_reason_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Agents failing each rule, alone and as the first failing rule, as of 2023-10-24."""
    flags = _rule_flags(LoanBook.read(spark, tables), DEFAULT_AS_OF)
    return rejection_reason_counts(flags)


def eligibility_funnel_job(spark: SparkSession, tables: str) -> DataFrame:
    """Agents left after each of the thirteen cumulative screening steps as of 2023-10-24."""
    return eligibility_funnel(LoanBook.read(spark, tables), read_table(spark, tables, BUREAU), DEFAULT_AS_OF)


def agent_screening_outcome_job(spark: SparkSession, tables: str) -> DataFrame:
    """The first screening step each roster agent fails as of 2023-10-24."""
    return agent_screening_outcome(LoanBook.read(spark, tables), read_table(spark, tables, BUREAU), DEFAULT_AS_OF)


def branch_eligibility_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Roster, eligible and screened agents per branch as of 2023-10-24."""
    return branch_eligibility_summary(LoanBook.read(spark, tables), read_table(spark, tables, BUREAU), DEFAULT_AS_OF)


def eligibility_backfill_job(spark: SparkSession, tables: str) -> DataFrame:
    """Eligible agents for every month end whose three snapshots are all present."""
    return eligibility_backfill(LoanBook.read(spark, tables))


def branch_eligibility_trend_job(spark: SparkSession, tables: str) -> DataFrame:
    """Roster and eligible agents per branch at every supported month end."""
    return branch_eligibility_trend(LoanBook.read(spark, tables))


def eligibility_change_job(spark: SparkSession, tables: str) -> DataFrame:
    """Agents whose eligibility differs between 2023-09-30 and 2023-10-24, with the rules that changed."""
    return eligibility_change(LoanBook.read(spark, tables), date(2023, 9, 30), DEFAULT_AS_OF)


AUDIT_SEED = 20231024


def audit_sample_job(spark: SparkSession, tables: str) -> DataFrame:
    """A seeded 5% sample of eligible agents per branch for file review."""
    eligible = eligibility_run(LoanBook.read(spark, tables), DEFAULT_AS_OF).select("user_key", "branch_code", "urn")
    # The sample reads the agents several times, so they are stored once.
    return audit_sample(cut_lineage(eligible, run_folder(spark, "audit_sample")), AUDIT_SEED)


def sample_size(n: int, percent: int = 5) -> int:
    """Rows an audit sample draws from a group of ``n``."""
    return (n * percent + 99) // 100
