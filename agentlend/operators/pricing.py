"""Top-up loan quotes for listed candidates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlend.functions.pricing import (
    base_topup,
    processing_fee,
    remaining_tenure,
    risk_adjusted_topup,
    risk_rate,
    topup_emi,
)
from agentlend.policy import PricingTerms

QUOTE_COLUMNS = (
    "topup_roi",
    "base_topup",
    "topup_amount",
    "processing_fee",
    "emi_6m",
    "emi_12m",
    "remaining_tenure",
    "max_tenure",
)


def with_topup_quote(df: DataFrame, today: date, terms: PricingTerms = PricingTerms()) -> DataFrame:
    """Append the eight quote columns computed from risk grade, sanctioned amount and maturity."""
    out = df.withColumns(
        {
            "topup_roi": risk_rate("risk_grade", terms.rates),
            "base_topup": base_topup("sanctioned_amount", terms.share, terms.cap),
        }
    ).withColumn("topup_amount", risk_adjusted_topup("base_topup", "risk_grade", terms.floor, terms.uplifts))
    tenure = remaining_tenure("maturity_date", F.lit(today))
    return out.withColumns(
        {
            "processing_fee": processing_fee("topup_amount", terms.fee_pct),
            **{f"emi_{n}m": topup_emi("topup_amount", "topup_roi", n) for n in terms.tenures},
            "remaining_tenure": tenure,
            "max_tenure": tenure,
        }
    )


def topup_quote(candidates: DataFrame, today: date, terms: PricingTerms = PricingTerms()) -> DataFrame:
    """One quote per candidate row, repeats kept."""
    return with_topup_quote(candidates, today, terms).select(
        "urn", "mobile_number", "risk_grade", "sanctioned_amount", *QUOTE_COLUMNS
    )


def topup_exposure_by_grade(priced: DataFrame) -> DataFrame:
    """Per risk grade (NULL its own group): candidates, priced rows, total amount and fees, mean rate."""
    return priced.groupBy("risk_grade").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count("topup_amount").alias("priced"),
        F.sum("topup_amount").alias("total_amount"),
        F.sum("processing_fee").alias("total_fee"),
        F.avg("topup_roi").alias("avg_roi"),
    )
