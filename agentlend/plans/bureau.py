"""Stage two (bureau screening) and the reports built on the bureau extract."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlend.functions.columns import is_live_status
from agentlend.operators import bureau as bu
from agentlend.operators.joins import left_join_keyed, left_join_on_columns
from agentlend.operators.roster import agent_roster
from agentlend.policy import DEFAULT_AS_OF, BureauPolicy
from agentlend.sources.files import delimited_scan, handoff_scan, stage_export
from agentlend.sources.tables import AGENTS, BUREAU, SCREENING, SNAPSHOTS, read_table, table_path
from agentlend.sources.workspace import run_folder

SCREENED_COLUMNS = (
    *bu.CANDIDATE_COLUMNS,
    "applicant_id",
    *bu.TRUNCATED_FIELDS,
    "instalment_amt",
    "outstanding_amt",
    "total_writeoff",
)


def bureau_screening_run(
    candidates: DataFrame,
    extract: DataFrame,
    policy: BureauPolicy = BureauPolicy(),
    review_dir: str | None = None,
) -> DataFrame:
    """Candidates with clean bureau records.

    Every candidate row is kept through the join (repeats stay repeated); one
    with no bureau record or no mobile number is dropped.  With ``review_dir``
    the bureau totals, the joined rows before the rules, the screened rows and
    the quarantined extract rows are written there.
    """
    clean, quarantine = bu.bureau_ingest(extract)
    summary = bu.bureau_summary(clean)
    spark = candidates.sparkSession
    if review_dir is not None:
        stage_export(quarantine, f"{review_dir}/bureau_quarantine")
        summary = spark.read.parquet(stage_export(summary, f"{review_dir}/bureau_summary"))
    screen = bu.bureau_screen(candidates, summary).select(*SCREENED_COLUMNS)
    if review_dir is not None:
        screen = spark.read.parquet(stage_export(screen, f"{review_dir}/joined_before_rules"))
    screened = bu.bureau_filter(screen, policy)
    if review_dir is not None:
        screened = spark.read.parquet(stage_export(screened, f"{review_dir}/screened_candidates"))
    return screened


def bureau_delivery_screening(
    candidates: DataFrame,
    deliveries: Sequence[str],
    policy: BureauPolicy = BureauPolicy(),
    review_dir: str | None = None,
) -> DataFrame:
    """Screen candidates against the bureau's own pipe-delimited text files.

    Fields are found by each delivery's header, so their order may differ and
    further fields do no harm; a delivery without a required field stops the run.
    """
    fields = {name: name for name in bu.BUREAU_FIELDS}
    parts = [delimited_scan(candidates.sparkSession, path, fields, line_breaks=True) for path in deliveries]
    return bureau_screening_run(candidates, reduce(DataFrame.unionByName, parts), policy, review_dir)


def agent_loan_exposure(agents: DataFrame, snapshots: DataFrame, extract: DataFrame, as_of: date) -> DataFrame:
    """Each roster agent's own borrowing: live loans, outstanding principal, worst DPD, bureau totals."""
    roster = agent_roster(agents, as_of)
    live = is_live_status("account_status")
    own = (
        snapshots.where((F.col("snapshot_date") == F.lit(as_of)) & F.col("urn").isNotNull())
        .groupBy("urn")
        .agg(
            F.count(F.when(live, F.lit(1))).alias("live_accounts"),
            F.sum(F.when(live, F.col("principal_outstanding"))).alias("outstanding"),
            F.max("overdue_days").alias("worst_dpd"),
        )
    )
    clean, _ = bu.bureau_ingest(extract)
    summary = bu.bureau_summary(clean).select(
        "applicant_id",
        F.col("outstanding_amt").alias("bureau_outstanding"),
        F.col("instalment_amt").alias("bureau_instalments"),
    )
    return (
        left_join_on_columns(left_join_keyed(roster, own, ["urn"], "urn"), summary, "mobile_number", "applicant_id")
        .select(
            "user_key",
            "urn",
            F.coalesce("live_accounts", F.lit(0).cast("bigint")).alias("live_accounts"),
            F.coalesce("outstanding", F.lit(0).cast("decimal(28,2)")).alias("outstanding"),
            "worst_dpd",
            "bureau_outstanding",
            "bureau_instalments",
        )
    )


# ---------------------------------------------------------------- jobs over a folder of tables


def read_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """The screening hand-off list with identifiers held as text."""
    return handoff_scan(spark, table_path(tables, SCREENING))


def handoff_read_job(spark: SparkSession, tables: str) -> DataFrame:
    """The screening hand-off list with identifiers held as text."""
    return read_candidates(spark, tables)


def bureau_extract_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Bureau rows with readable amounts; unreadable rows are written to a quarantine folder."""
    clean, quarantine = bu.bureau_ingest(read_table(spark, tables, BUREAU))
    stage_export(quarantine, f"{run_folder(spark, 'bureau_extract_ingest')}/quarantine")
    return clean


def bureau_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """The bureau extract totalled per applicant."""
    clean, _ = bu.bureau_ingest(read_table(spark, tables, BUREAU))
    return bu.bureau_summary(clean)


def bureau_screening_run_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stage two: screening-list candidates with clean bureau records, with review copies."""
    return bureau_screening_run(
        read_candidates(spark, tables),
        read_table(spark, tables, BUREAU),
        review_dir=run_folder(spark, "bureau_screening_run"),
    )


def _summary(spark: SparkSession, tables: str) -> DataFrame:
    clean, _ = bu.bureau_ingest(read_table(spark, tables, BUREAU))
    return bu.bureau_summary(clean)


def bureau_rejections_job(spark: SparkSession, tables: str) -> DataFrame:
    """Which bureau rules each matched candidate row fails."""
    return bu.bureau_rejections(bu.bureau_screen(read_candidates(spark, tables), _summary(spark, tables)))


def bureau_unmatched_candidates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Candidates with no bureau record for their mobile number."""
    return bu.bureau_unmatched(read_candidates(spark, tables), _summary(spark, tables))


def agent_loan_exposure_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each roster agent's own live loans, outstanding principal, worst DPD and bureau totals."""
    return agent_loan_exposure(
        read_table(spark, tables, AGENTS),
        read_table(spark, tables, SNAPSHOTS),
        read_table(spark, tables, BUREAU),
        DEFAULT_AS_OF,
    )


def bureau_prefixed_references_job(spark: SparkSession, tables: str) -> DataFrame:
    """Bureau references that match a candidate only without their extra leading zero."""
    return bu.prefixed_references(read_table(spark, tables, BUREAU), read_candidates(spark, tables))


def bureau_tradeline_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tradelines, quarantined rows, applicants and amounts per bureau member and account type."""
    return bu.tradeline_profile(read_table(spark, tables, BUREAU))
