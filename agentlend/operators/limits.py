"""Approved amounts for screened agents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlend.operators.joins import left_join_keyed
from agentlend.policy import OfferTerms, PricingTerms
from agentlend.sources.workspace import cut_lineage


def _number(name: str) -> Column:
    return F.when(~F.isnan(name), F.col(name))


def _best_amounts(rows: DataFrame, name: str, *first: str) -> DataFrame:
    """Per urn, the amounts of the row that ranks highest by ``first``, maximum and minimum; NULL ranks lowest."""
    amounts = rows.select("urn", *first, _number("max_amount_approved").alias("most"), _number("min_amount_approved").alias("least"))
    usable = amounts.where(F.col("urn").isNotNull() & F.col("most").isNotNull())
    return usable.groupBy("urn").agg(F.max(F.struct(*first, "most", "least")).alias(name))


def approved_limits(
    screened: DataFrame,
    approved: DataFrame,
    offers: DataFrame,
    terms: OfferTerms = OfferTerms(),
    pricing: PricingTerms = PricingTerms(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Maximum and minimum amount of every screened agent, and where they come from.

    The first source with a maximum for the agent's urn decides: the approved
    limits, then the latest published offer, then a capped share of the average
    sales.  A missing minimum is the standing one, or the maximum if that is lower.
    ``keep`` names further columns of the agents to return.
    """
    joined = left_join_keyed(screened, _best_amounts(approved, "_approved"), ["urn"], "urn")
    joined = left_join_keyed(joined, _best_amounts(offers, "_published", "time_stamp"), ["urn"], "urn")
    by_sales = F.least(F.col("gtv_avg") * pricing.share, F.lit(float(pricing.cap)))
    source = (
        F.when(F.col("_approved").isNotNull(), "approved").when(F.col("_published").isNotNull(), "published").otherwise("sales")
    )
    most = F.coalesce("_approved.most", "_published.most", by_sales)
    least = F.when(F.col("_approved").isNotNull(), F.col("_approved.least")).otherwise(F.col("_published.least"))
    return joined.select(
        "user_key",
        "urn",
        "branch_code",
        most.alias("max_amount_approved"),
        F.coalesce(least, F.least(F.lit(float(terms.fixed_min_amount)), most)).alias("min_amount_approved"),
        source.alias("limit_source"),
        *keep,
    )


def within_budget(limits: DataFrame, budget: float | None, scratch: str, rank_by: str = "gtv_avg") -> DataFrame:
    """The agents first in line whose maxima add up to no more than ``budget``, with the running total ``committed``.

    Agents line up by ``rank_by``, greatest first, then by user_key.  The first whose limit would break the budget
    gets nothing, nor does anyone after.  By default the budget is half of all maxima.

    The line is cut into ranges that tasks add up on their own; only the ranges' totals are added up in one place.
    """
    order = [F.desc(rank_by), F.asc("user_key")]
    exact = F.coalesce(F.col("max_amount_approved").cast("decimal(24,6)"), F.lit(0))
    ranged = limits.repartitionByRange(*order).withColumns({"_range": F.spark_partition_id(), "_amount": exact})
    line = cut_lineage(ranged, scratch)
    ranges = line.groupBy("_range").agg(F.sum("_amount").alias("_sum")).sort("_range").collect()
    total = sum(r["_sum"] for r in ranges)
    before, running = [], 0
    for r in ranges:
        before.append((r["_range"], running))
        running += r["_sum"]
    spent = F.create_map(*[F.lit(x) for pair in before for x in pair]) if before else F.create_map(F.lit(0), F.lit(0))
    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    committed = spent[F.col("_range")] + F.sum("_amount").over(so_far)
    most = F.lit(total) / 2 if budget is None else F.lit(budget).cast("decimal(24,6)")
    return line.withColumn("committed", committed).where(F.col("committed") <= most).withColumn(
        "committed", F.col("committed").cast("double")
    ).drop("_range", "_amount")
