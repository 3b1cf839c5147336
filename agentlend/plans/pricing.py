"""Top-up pricing of screened candidates (an opt-in step after the bureau screen)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from agentlend.operators.pricing import topup_exposure_by_grade, topup_quote, with_topup_quote
from agentlend.plans.bureau import bureau_screening_run, read_candidates
from agentlend.policy import DEFAULT_PRICING_DATE, BureauPolicy, PricingTerms
from agentlend.sources.files import stage_export
from agentlend.sources.tables import BUREAU, read_table
from agentlend.sources.workspace import run_folder


def topup_pricing_run(
    candidates: DataFrame,
    extract: DataFrame,
    today: date,
    terms: PricingTerms = PricingTerms(),
    bureau_policy: BureauPolicy = BureauPolicy(),
    review_dir: str | None = None,
) -> DataFrame:
    """Price a top-up for every candidate row passing the bureau screen."""
    priced = with_topup_quote(bureau_screening_run(candidates, extract, bureau_policy), today, terms)
    if review_dir is not None:
        priced = priced.sparkSession.read.parquet(stage_export(priced, f"{review_dir}/priced_candidates"))
    return priced


def topup_quote_job(spark: SparkSession, tables: str) -> DataFrame:
    """A top-up quote for every screening-list row, priced on 2023-10-31."""
    return topup_quote(read_candidates(spark, tables), DEFAULT_PRICING_DATE)


def topup_pricing_run_job(spark: SparkSession, tables: str) -> DataFrame:
    """Top-up quotes for the candidates passing the bureau screen, with a review copy."""
    return topup_pricing_run(
        read_candidates(spark, tables),
        read_table(spark, tables, BUREAU),
        DEFAULT_PRICING_DATE,
        review_dir=run_folder(spark, "topup_pricing_run"),
    )


def topup_exposure_by_grade_job(spark: SparkSession, tables: str) -> DataFrame:
    """Total top-up amounts and fees of the screened candidates per risk grade."""
    priced = topup_pricing_run(read_candidates(spark, tables), read_table(spark, tables, BUREAU), DEFAULT_PRICING_DATE)
    return topup_exposure_by_grade(priced)
