"""Column builders for top-up loan pricing and offer limits.

All results are doubles, as the figures are quotes rather than booked amounts.
A NULL input amount keeps every derived amount NULL: the caps below use
``when`` rather than ``least``/``greatest``, which would skip the NULL and
quote the cap instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agentlend.functions.columns import col_

# Annual interest rate in percent per risk grade; any other grade is priced at 0.
RISK_RATES = {"Low Risk": 24.5, "Medium Risk": 26.0, "High Risk": 27.5}
# Amount uplift per risk grade; other grades keep the base amount.
RISK_UPLIFTS = {"Low Risk": 1.15, "Medium Risk": 1.10}


def risk_rate(grade: str | Column, rates: dict[str, float] | None = None) -> Column:
    """Rate for the grade (exact text), 0.0 for any other grade or NULL."""
    rates = RISK_RATES if rates is None else rates
    g = col_(grade)
    expr = None
    for name, rate in rates.items():
        expr = (F.when if expr is None else expr.when)(g == F.lit(name), F.lit(float(rate)))
    return expr.otherwise(F.lit(0.0))


def base_topup(amount: str | Column, share: float = 0.4, cap: float = 20000) -> Column:
    """``share`` of the sanctioned amount, replaced by ``cap`` when above it."""
    x = col_(amount).cast("double") * F.lit(float(share))
    return F.when(x > F.lit(float(cap)), F.lit(float(cap))).otherwise(x)


def risk_adjusted_topup(
    base: str | Column, grade: str | Column, floor: float = 10000, uplifts: dict[str, float] | None = None
) -> Column:
    """Base amount times the grade's uplift, then raised to ``floor``."""
    uplifts = RISK_UPLIFTS if uplifts is None else uplifts
    b, g = col_(base), col_(grade)
    adjusted = None
    for name, factor in uplifts.items():
        adjusted = (F.when if adjusted is None else adjusted.when)(g == F.lit(name), b * F.lit(float(factor)))
    adjusted = adjusted.otherwise(b)
    return F.when(adjusted < F.lit(float(floor)), F.lit(float(floor))).otherwise(adjusted)


def processing_fee(amount: str | Column, pct: float = 1.18) -> Column:
    """Fee including tax, unrounded."""
    return col_(amount) * F.lit(pct / 100)


def round_half_even_cents(x: Column) -> Column:
    """Scale to cents, round half to even, scale back (matches NumPy rounding of floats)."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def topup_emi(amount: str | Column, annual_rate_pct: str | Column, months: int) -> Column:
    """Level monthly payment as a negative cash flow, rounded to cents.

    ``-P r / (1 - (1 + r)^-n)`` with ``r`` the monthly rate; ``-P / n`` when the
    rate is zero, so an unpriced grade does not divide by zero.
    """
    p = col_(amount)
    r = col_(annual_rate_pct) / F.lit(1200.0)
    n = F.lit(float(months))
    annuity = -p * r / (F.lit(1.0) - F.pow(F.lit(1.0) + r, -n))
    flat = -p / n
    return round_half_even_cents(F.when(r == F.lit(0.0), flat).otherwise(annuity))


def remaining_tenure(maturity: str | Column, today: str | Column) -> Column:
    """Months to maturity, a month counted as 30 days; negative once matured."""
    return F.datediff(col_(maturity), col_(today)).cast("double") / F.lit(30.0)


def rounded_limit(amount: str | Column) -> Column:
    """Amount rounded to a whole unit, halves to even; NULL stays NULL."""
    return F.bround(col_(amount), 0).cast("bigint")
