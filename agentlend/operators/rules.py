"""The ten eligibility rules as boolean columns over the feature table.

Missing loan history passes (a NULL instalment count, DPD or overdue spell is
not a failure) while missing sales fail.  Each rule is wrapped so it is never
NULL, because a plain comparison with NULL would silently drop the row.
All rules run in a single ``where``; Catalyst fuses them into one predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlend.functions.columns import NO, VINTAGE_3M_PASS, YES
from agentlend.policy import EligibilityPolicy

RULE_NAMES = ("vintage", "gtv", "emi", "dpd_m0", "dpd_m1", "dpd_m2", "overdue", "writeoff", "otr", "dls")


def _never_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def rule_vintage() -> Column:
    return _never_null(F.col("vintage_bucket") == F.lit(VINTAGE_3M_PASS))


def rule_gtv() -> Column:
    return _never_null(F.col("gtv_ok") == F.lit(YES))


def rule_emi_paid(minimum: int = 12) -> Column:
    c = F.col("emi_paid")
    return c.isNull() | _never_null(c >= F.lit(minimum))


def rule_clean_dpd(col: str) -> Column:
    """The month's DPD is exactly 0 or missing; negative values fail."""
    c = F.col(col)
    return c.isNull() | _never_null(c == F.lit(0))


def rule_max_overdue(maximum: int = 30) -> Column:
    c = F.col("max_overdue_days")
    return c.isNull() | _never_null(c <= F.lit(maximum))


def rule_no_flag(col: str) -> Column:
    return _never_null(F.col(col) == F.lit(NO))


def rule_columns(policy: EligibilityPolicy = EligibilityPolicy()) -> dict[str, Column]:
    """Rule name to pass/fail column, in screening order."""
    return {
        "vintage": rule_vintage(),
        "gtv": rule_gtv(),
        "emi": rule_emi_paid(policy.min_emi_paid),
        "dpd_m0": rule_clean_dpd("dpd_m0"),
        "dpd_m1": rule_clean_dpd("dpd_m1"),
        "dpd_m2": rule_clean_dpd("dpd_m2"),
        "overdue": rule_max_overdue(policy.max_overdue_days),
        "writeoff": rule_no_flag("writeoff"),
        "otr": rule_no_flag("otr"),
        "dls": rule_no_flag("dls"),
    }


def all_rules(policy: EligibilityPolicy = EligibilityPolicy()) -> Column:
    cols = list(rule_columns(policy).values())
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def eligibility_filter(features: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Feature rows passing all ten rules, every column kept."""
    return features.where(all_rules(policy))


def with_rule_flags(features: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Add ``ok_<rule>`` booleans and ``eligible``."""
    flags = {f"ok_{k}": v for k, v in rule_columns(policy).items()}
    out = features.withColumns(flags)
    eligible = F.lit(True)
    for k in flags:
        eligible = eligible & F.col(k)
    return out.withColumn("eligible", eligible)


def rejection_reason_counts(flags: DataFrame) -> DataFrame:
    """Per rule: agents failing it, and agents for whom it is the first failing rule.

    One aggregate over the flag table, unpivoted to one row per rule.
    """
    aggs = []
    passed_before = F.lit(True)
    for name in RULE_NAMES:
        ok = F.col(f"ok_{name}")
        aggs.append(F.count(F.when(~ok, F.lit(1))).alias(f"_f_{name}"))
        aggs.append(F.count(F.when(passed_before & ~ok, F.lit(1))).alias(f"_ff_{name}"))
        passed_before = passed_before & ok
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("rule_order"),
                F.lit(name).alias("rule"),
                F.col(f"_f_{name}").alias("failing"),
                F.col(f"_ff_{name}").alias("first_failing"),
            )
            for i, name in enumerate(RULE_NAMES)
        ]
    )
    return flags.agg(*aggs).select(F.inline(rows))
