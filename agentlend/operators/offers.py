"""Offer records: shaping approved limits, and reading the offers table back.

The offers table is append-only in practice, and one month's batch was once
appended twice.  The readers here undo such repeats with mergeable
aggregates (``max_by``, ``count``), never by ranking all rows of an id.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlend.functions.columns import month_start_text, offer_id, run_month, run_timestamp
from agentlend.functions.pricing import rounded_limit
from agentlend.policy import OfferTerms

OFFER_COLUMNS = (
    "offer_id",
    "urn",
    "branch_code",
    "pre_approved",
    "product",
    "start_date",
    "end_date",
    "risk_score",
    "top_up_roi",
    "max_amount_approved",
    "min_amount_approved",
    "time_stamp",
)


def offer_constants(df: DataFrame, terms: OfferTerms = OfferTerms()) -> DataFrame:
    """Add the fixed fields: pre-approved flag, product, risk score and the rate text."""
    return df.withColumns(
        {
            "pre_approved": F.lit(terms.pre_approved),
            "product": F.lit(terms.product),
            "risk_score": F.lit(terms.risk_score).cast("int"),
            "top_up_roi": F.lit(terms.top_up_roi),
        }
    )


def offer_validity(df: DataFrame, offer_date: date) -> DataFrame:
    """Validity from the first of the offer month to the offer date, as ``yyyy-MM-dd`` text."""
    return df.withColumns(
        {
            "start_date": month_start_text(F.lit(offer_date)),
            "end_date": F.lit(offer_date.strftime("%Y-%m-%d")),
        }
    )


def offer_projection(df: DataFrame) -> DataFrame:
    """The offer columns in the offers table's order."""
    return df.select(*OFFER_COLUMNS)


def offer_records(limits: DataFrame, offer_date: date, run_ts: datetime, terms: OfferTerms = OfferTerms()) -> DataFrame:
    """Approved limits to 12-column offer records, one per input row.

    Validity comes from ``offer_date`` (first of its month to the date itself);
    the id month and the stamp come from ``run_ts``, the moment of the run.
    """
    stamped = limits.withColumns(
        {
            "offer_id": offer_id("urn", "branch_code", run_month(run_ts)),
            "time_stamp": run_timestamp(run_ts),
        }
    )
    return offer_projection(offer_validity(offer_constants(stamped, terms), offer_date))


def limit_bounds(limits: DataFrame, terms: OfferTerms = OfferTerms()) -> DataFrame:
    """Maximum rounded half-to-even to whole units and a fixed minimum (not checked against it)."""
    return limits.select(
        "urn",
        "branch_code",
        rounded_limit("max_amount_approved").alias("max_amount"),
        F.lit(terms.fixed_min_amount).cast("bigint").alias("min_amount"),
    )


def _row_struct(df: DataFrame) -> F.Column:
    return F.struct(*[F.col(c) for c in df.columns if c != "offer_id"])


def offer_history_latest(offers: DataFrame) -> DataFrame:
    """One row per offer id: the latest appended copy, with the number of copies.

    Copies stamped at the same second are told apart by their own values (the
    greatest wins, NULL lowest), so reruns always return the same row.
    """
    row = _row_struct(offers)
    latest = (
        offers.where(F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(F.max_by(row, F.struct(F.col("time_stamp"), row)).alias("_row"), F.count(F.lit(1)).alias("copies"))
    )
    return latest.select("offer_id", "_row.*", "copies")


def offer_duplicate_audit(offers: DataFrame) -> DataFrame:
    """Offer ids appended more than once, and the runs that did it."""
    n = F.count(F.lit(1))

    def same(c: str) -> F.Column:
        return ((F.count(c) == n) | (F.count(c) == 0)) & F.coalesce(F.min(c) == F.max(c), F.lit(True))

    return (
        offers.where(F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(
            n.alias("copies"),
            F.min("time_stamp").alias("first_stamp"),
            F.max("time_stamp").alias("last_stamp"),
            F.count_distinct("time_stamp").alias("distinct_stamps"),
            (same("max_amount_approved") & same("min_amount_approved")).alias("same_amounts"),
        )
        .where(F.col("copies") > 1)
    )


def offer_batch_reconciliation(limits: DataFrame, offers: DataFrame) -> DataFrame:
    """New, repeated and dropped (urn, branch) pairs between a batch and the previous run.

    The previous run is the offers with the greatest ``start_date``.  Both sides
    are stacked and grouped once by pair instead of a full outer join.
    """
    keys = F.col("urn").isNotNull() & F.col("branch_code").isNotNull()
    last_start = offers.agg(F.max("start_date").alias("start_date"))
    previous = offers.join(last_start, "start_date").where(keys).select(
        "urn", "branch_code", F.lit(False).alias("in_batch"), "max_amount_approved"
    )
    batch = limits.where(keys).select("urn", "branch_code", F.lit(True).alias("in_batch"), "max_amount_approved")
    both = batch.unionByName(previous).groupBy("urn", "branch_code").agg(
        F.max(F.col("in_batch").cast("int")).alias("_b"),
        F.max((~F.col("in_batch")).cast("int")).alias("_p"),
        F.max(F.when(F.col("in_batch"), F.col("max_amount_approved"))).alias("batch_max"),
        F.max(F.when(~F.col("in_batch"), F.col("max_amount_approved"))).alias("previous_max"),
    )
    status = (
        F.when((F.col("_b") == 1) & (F.col("_p") == 1), F.lit("repeat"))
        .when(F.col("_b") == 1, F.lit("new"))
        .otherwise(F.lit("dropped"))
    )
    return both.select("urn", "branch_code", status.alias("status"), "batch_max", "previous_max")


def offer_monthly_summary(latest: DataFrame) -> DataFrame:
    """Offers per validity month and branch, each offer id once."""
    return latest.groupBy("start_date", "branch_code").agg(
        F.count(F.lit(1)).alias("offers"),
        F.sum("max_amount_approved").alias("total_max"),
        F.avg("max_amount_approved").alias("avg_max"),
    )


def one_offer_per_id(batch: DataFrame) -> DataFrame:
    """A batch reduced to one row per offer id: greatest maximum, then greatest minimum."""
    order = F.struct(F.col("max_amount_approved"), F.col("min_amount_approved"))
    return (
        batch.where(F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(F.max_by(_row_struct(batch), order).alias("_row"))
        .select("offer_id", "_row.*")
    )


def merge_offers(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """The offers table after merging a batch: each batch offer id exactly once.

    Existing rows whose id is NULL or absent from the batch stay as they are.
    The merge is idempotent: merging the same batch into its own result gives
    the same table.
    """
    new = one_offer_per_id(batch).select(*OFFER_COLUMNS).withColumn("risk_score", F.col("risk_score").cast("bigint"))
    # An anti join keeps rows whose key is NULL, as they match nothing.
    kept = existing.select(*OFFER_COLUMNS).join(new.select("offer_id"), "offer_id", "left_anti")
    return kept.unionByName(new)
