"""Column builders for agent features, bureau amounts and offer records.

Every builder returns a native Spark ``Column`` so the work stays inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vintage labels, spelled exactly as downstream screens expect them.
VINTAGE_3M_PASS = ">=3 Month"
VINTAGE_3M_FAIL = "< 3 Months"
YES, NO = "Yes", "No"
ACTIVE, INACTIVE = "Active", "Inactive"

# Bureau amount fields that carry no value.
MISSING_AMOUNT_TOKENS = ("", "NA", "N/A", "null", "NaN", "nan")
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
AMOUNT_TYPE = "decimal(18,2)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ------------------------------------------------------------------ vintage


def vintage_days(as_of: str | Column, onboard: str | Column) -> Column:
    """Whole days between onboarding and the as-of date."""
    return F.datediff(col_(as_of), col_(onboard))


def vintage_months(as_of: str | Column, onboard: str | Column, days_per_month: float = 30.44) -> Column:
    """Vintage in months, a month counted as ``days_per_month`` days (not calendar months)."""
    return vintage_days(as_of, onboard) / F.lit(float(days_per_month))


def vintage_bucket(as_of, onboard, months: float = 3, days_per_month: float = 30.44) -> Column:
    """``>=3 Month`` once the agent has ``months`` months of vintage, else ``< 3 Months``."""
    return F.when(vintage_months(as_of, onboard, days_per_month) >= months, F.lit(VINTAGE_3M_PASS)).otherwise(
        F.lit(VINTAGE_3M_FAIL)
    )


def vintage_6m_flag(as_of, onboard, months: float = 6, days_per_month: float = 30.44) -> Column:
    """``Yes`` once the agent has six months of vintage, else ``No``."""
    return F.when(vintage_months(as_of, onboard, days_per_month) >= months, F.lit(YES)).otherwise(F.lit(NO))


# ------------------------------------------------------------------ sales


def gtv_average(cols: list[str]) -> Column:
    """Mean of the monthly totals, NULL when any month is NULL.

    The decimals are added exactly and converted once, so the average does not
    depend on the order of the months.
    """
    total = col_(cols[0])
    for c in cols[1:]:
        total = total + col_(c)
    return total.cast("double") / F.lit(float(len(cols)))


def gtv_flag(avg: str | Column, threshold: float = 25000) -> Column:
    """``Yes`` when the average reaches the threshold; ``No`` otherwise, NULL included."""
    return F.when(col_(avg) >= F.lit(float(threshold)), F.lit(YES)).otherwise(F.lit(NO))


# ------------------------------------------------------------------ loans


def is_live_status(status: str | Column) -> Column:
    """A loan row is live unless its status mentions ``close`` in any letter case.

    NULL status is not live. ``Foreclosure`` does not contain ``close`` and so
    is live. The result is never NULL.
    """
    s = col_(status)
    return s.isNotNull() & ~F.lower(s).contains("close")


def mentions_close(status: str | Column) -> Column:
    """True when the status contains ``close`` in any case; NULL status gives False."""
    return F.coalesce(F.lower(col_(status)).contains("close"), F.lit(False))


def activity_status(live: str | Column) -> Column:
    """``Inactive`` when there is no live account, else ``Active``."""
    return F.when(F.coalesce(col_(live), F.lit(0)) == 0, F.lit(INACTIVE)).otherwise(F.lit(ACTIVE))


def fill_defaults(df, defaults: dict):
    """Replace missing values per column (for example 0 for counts, ``No`` for flags), keeping types."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def yes_no(flag: str | Column) -> Column:
    """``Yes`` for a true flag, ``No`` for false or NULL."""
    return F.when(F.coalesce(col_(flag), F.lit(False)), F.lit(YES)).otherwise(F.lit(NO))


def dpd_bucket(days: str | Column) -> Column:
    """Days-past-due bucket: current, 1-30, 31-60, 61-90, 90+ or unknown."""
    d = col_(days)
    return (
        F.when(d.isNull(), F.lit("unknown"))
        .when(d <= 0, F.lit("current"))
        .when(d <= 30, F.lit("1-30"))
        .when(d <= 60, F.lit("31-60"))
        .when(d <= 90, F.lit("61-90"))
        .otherwise(F.lit("90+"))
    )


# ------------------------------------------------------------------ bureau amounts


def is_missing_amount(raw: str | Column) -> Column:
    """The field is NULL, empty, or a not-available token (surrounding blanks ignored)."""
    r = col_(raw)
    return r.isNull() | F.trim(r).isin(*MISSING_AMOUNT_TOKENS)


def parse_amount(raw: str | Column) -> Column:
    """Text amount to ``decimal(18,2)``; missing tokens and unreadable text give NULL."""
    t = F.trim(col_(raw))
    return F.when(~is_missing_amount(raw) & t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast(AMOUNT_TYPE))


def amount_readable(raw: str | Column) -> Column:
    """True when the field is missing or a plain decimal that fits the amount type."""
    return is_missing_amount(raw) | parse_amount(raw).isNotNull()


def truncate_whole(amount: str | Column) -> Column:
    """Truncate toward zero to whole units."""
    return col_(amount).cast("bigint")


# ------------------------------------------------------------------ offers


def offer_id(urn: str | Column, branch: str | Column, run_month: str) -> Column:
    """``urn_branch_yyyyMM``; NULL when either part is missing (``concat`` keeps NULL)."""
    return F.concat(col_(urn), F.lit("_"), col_(branch), F.lit("_"), F.lit(run_month))


def month_start_text(d: str | Column) -> Column:
    """First day of the month of ``d`` as ``yyyy-MM-dd`` text."""
    return F.date_format(F.trunc(col_(d), "month"), "yyyy-MM-dd")


def run_month(run_ts) -> str:
    """``yyyyMM`` of the run time, the month part of offer ids."""
    return run_ts.strftime("%Y%m")


def run_timestamp(run_ts) -> Column:
    """The run time to the second as ``yyyy-MM-dd HH:mm:ss`` text, one value for every row."""
    return F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S"))
