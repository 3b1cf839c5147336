"""Stage three (offer publishing), rerun-safe merging, and offer-table reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlend.functions.columns import run_month
from agentlend.operators import offers as of
from agentlend.operators.limits import approved_limits, within_budget
from agentlend.plans.eligibility import screened_agents
from agentlend.policy import DEFAULT_AS_OF, DEFAULT_OFFER_DATE, OfferTerms
from agentlend.sources import versioned
from agentlend.sources.files import stage_export
from agentlend.sources.tables import BUREAU, LIMITS, OFFERS, LoanBook, read_table, source_of
from agentlend.sources.workspace import run_folder, table_location

DEFAULT_RUN_TS = datetime(2023, 11, 2, 10, 15, 30)


def offer_publish_run(
    limits: DataFrame,
    offer_date: date,
    run_ts: datetime,
    terms: OfferTerms = OfferTerms(),
    review_dir: str | None = None,
    offers_table: str | None = None,
) -> DataFrame:
    """Shape approved limits into offer records and append them to the offers table.

    Appending is not idempotent: publishing the same batch twice leaves it
    twice in the table (use ``offer_upsert`` for rerun-safe publishing).
    ``offers_table`` is a Parquet folder created on first append; no index
    column is written.
    """
    records = of.offer_records(limits, offer_date, run_ts, terms)
    if review_dir is not None:
        records = records.sparkSession.read.parquet(stage_export(records, f"{review_dir}/offer_records"))
    if offers_table is not None:
        records.write.mode("append").parquet(offers_table)
    return records


SLICE_PREFIX = "month="


def _slice_of(offer_id: F.Column) -> F.Column:
    """Month slice of an offer id (its ``_yyyyMM`` suffix); ids without one share the slice ``none``."""
    month = F.regexp_extract(offer_id, r"_([0-9]{6})$", 1)
    return F.concat(F.lit(SLICE_PREFIX), F.when(month != F.lit(""), month).otherwise(F.lit("none")))


def read_offers_table(spark: SparkSession, table_root: str, seed: DataFrame | None = None) -> DataFrame:
    """The current offers table: the newest committed version of every month slice.

    Slices never merged into come from ``seed``, the table as first published.
    """
    paths = versioned.latest_paths(spark, table_root, SLICE_PREFIX)
    parts = []
    if paths:
        parts.append(spark.read.schema(_offer_table_schema()).parquet(*paths.values()))
    if seed is not None:
        untouched = seed.where(~_slice_of(F.col("offer_id")).isin(*paths)) if paths else seed
        parts.append(untouched.select(*of.OFFER_COLUMNS).withColumn("risk_score", F.col("risk_score").cast("bigint")))
    if not parts:
        return spark.createDataFrame([], _offer_table_schema())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def offer_upsert(
    spark: SparkSession,
    table_root: str,
    batch: DataFrame,
    run_ts: datetime,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Merge a batch into the offers table so each of its offer ids appears once; return the table.

    Offer ids end with the month of their run, so a batch can only meet ids of
    its own month: only that month's slice is merged and rewritten, however
    long the history.  The base of the merge is always the slice's newest
    committed version (at first the seed's rows of that month), so batches may
    share a run time or arrive out of order.  Merging a batch again, also after
    a stop part-way, changes nothing.
    """
    month = run_month(run_ts)
    key = f"{SLICE_PREFIX}{month}"
    base = versioned.read_latest(spark, table_root, key)
    if base is None:
        base = (
            seed.where(_slice_of(F.col("offer_id")) == F.lit(key))
            if seed is not None
            else spark.createDataFrame([], _offer_table_schema())
        )
    versioned.commit_version(of.merge_offers(base, batch), table_root, key, versioned.new_version_number())
    return read_offers_table(spark, table_root, seed)


def _offer_table_schema() -> str:
    return (
        "offer_id string, urn string, branch_code string, pre_approved string, product string, "
        "start_date string, end_date string, risk_score bigint, top_up_roi string, "
        "max_amount_approved double, min_amount_approved double, time_stamp string"
    )


def preapproval_end_to_end(
    book: LoanBook,
    extract: DataFrame,
    approved: DataFrame,
    offers: DataFrame,
    as_of: date,
    offer_date: date,
    run_ts: datetime,
    terms: OfferTerms = OfferTerms(),
    review_dir: str | None = None,
    offers_table: str | None = None,
) -> DataFrame:
    """Agents to offer records in one run: eligibility, bureau screen, amounts, records.

    Every screened agent gets a record.  With ``review_dir`` the eligible agents,
    the screened agents and the records are written there.  With ``offers_table``
    the records that have an id are merged into that table; a rerun adds none.
    """
    spark = extract.sparkSession
    screened = screened_agents(book, extract, as_of, review_dir=review_dir)
    if review_dir is not None:
        screened = spark.read.parquet(stage_export(screened, f"{review_dir}/screened_agents"))
    records = of.offer_records(approved_limits(screened, approved, offers, terms), offer_date, run_ts, terms)
    if review_dir is not None:
        records = spark.read.parquet(stage_export(records, f"{review_dir}/offer_records"))
    if offers_table is not None:
        offer_upsert(spark, offers_table, records, run_ts)
    return records


def budgeted_offer_run(
    book: LoanBook,
    extract: DataFrame,
    approved: DataFrame,
    offers: DataFrame,
    as_of: date,
    offer_date: date,
    run_ts: datetime,
    review_dir: str,
    budget: float | None = None,
    terms: OfferTerms = OfferTerms(),
) -> DataFrame:
    """Offer credit to the screened agents with the highest sales until a budget is spent.

    Without ``budget`` half of what all screened agents could get is spent.  The funded agents' offer records are
    written to ``review_dir``.
    """
    screened = screened_agents(book, extract, as_of, review_dir=review_dir)
    limits = approved_limits(screened, approved, offers, terms, keep=["gtv_avg"])
    funded = within_budget(limits, budget, f"{review_dir}/scratch").select(
        "user_key", "urn", "branch_code", "gtv_avg", "max_amount_approved", "min_amount_approved", "committed"
    )
    stage_export(of.offer_records(funded, offer_date, run_ts, terms), f"{review_dir}/offer_records")
    return funded


# ---------------------------------------------------------------- jobs over a folder of tables


def offer_publish_run_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stage three: offer records for the approved limits, written for review and appended to the offers table."""
    run = run_folder(spark, "offer_publish_run")
    return offer_publish_run(
        read_table(spark, tables, LIMITS),
        DEFAULT_OFFER_DATE,
        DEFAULT_RUN_TS,
        review_dir=run,
        offers_table=table_location(spark, "published_offers_appended", tables),
    )


def offer_upsert_job(spark: SparkSession, tables: str) -> DataFrame:
    """The offers table after merging this run's batch so each batch offer id appears once."""
    batch = of.offer_records(read_table(spark, tables, LIMITS), DEFAULT_OFFER_DATE, DEFAULT_RUN_TS)
    inputs = " ".join(source_of(spark, tables, name) for name in (LIMITS, OFFERS))
    return offer_upsert(
        spark,
        table_location(spark, "offers", inputs),
        batch,
        DEFAULT_RUN_TS,
        seed=read_table(spark, tables, OFFERS),
    )


def offer_limit_bounds_job(spark: SparkSession, tables: str) -> DataFrame:
    """Approved maxima rounded half to even and the fixed minimum."""
    return of.limit_bounds(read_table(spark, tables, LIMITS))


def offer_history_latest_job(spark: SparkSession, tables: str) -> DataFrame:
    """One current row per offer id of the offers table, with its number of copies."""
    return of.offer_history_latest(read_table(spark, tables, OFFERS))


def offer_duplicate_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    """Offer ids appended more than once, and the runs that did it."""
    return of.offer_duplicate_audit(read_table(spark, tables, OFFERS))


def offer_batch_reconciliation_job(spark: SparkSession, tables: str) -> DataFrame:
    """New, repeated and dropped customers between this batch and the previous run."""
    return of.offer_batch_reconciliation(read_table(spark, tables, LIMITS), read_table(spark, tables, OFFERS))


def offer_monthly_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Offers per validity month and branch, each offer id once."""
    return of.offer_monthly_summary(of.offer_history_latest(read_table(spark, tables, OFFERS)))


def approved_limits_job(spark: SparkSession, tables: str) -> DataFrame:
    """Approved amounts of every agent screened as of 2023-10-24."""
    screened = screened_agents(LoanBook.read(spark, tables), read_table(spark, tables, BUREAU), DEFAULT_AS_OF)
    return approved_limits(screened, read_table(spark, tables, LIMITS), read_table(spark, tables, OFFERS))


def preapproval_end_to_end_job(spark: SparkSession, tables: str) -> DataFrame:
    """Eligibility, bureau screen, approved amounts and published offers in one run, with review copies."""
    return preapproval_end_to_end(
        LoanBook.read(spark, tables),
        read_table(spark, tables, BUREAU),
        read_table(spark, tables, LIMITS),
        read_table(spark, tables, OFFERS),
        DEFAULT_AS_OF,
        DEFAULT_OFFER_DATE,
        DEFAULT_RUN_TS,
        review_dir=run_folder(spark, "preapproval_end_to_end"),
        offers_table=table_location(spark, "preapproved_offers", tables),
    )


def budgeted_offer_run_job(spark: SparkSession, tables: str) -> DataFrame:
    """Agents funded with half of what all agents screened as of 2023-10-24 could get, highest sales first."""
    return budgeted_offer_run(
        LoanBook.read(spark, tables),
        read_table(spark, tables, BUREAU),
        read_table(spark, tables, LIMITS),
        read_table(spark, tables, OFFERS),
        DEFAULT_AS_OF,
        DEFAULT_OFFER_DATE,
        DEFAULT_RUN_TS,
        run_folder(spark, "budgeted_offer_run"),
    )
