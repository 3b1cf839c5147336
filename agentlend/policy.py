"""Thresholds of the screening rules and the terms of published offers.

Defaults are the lender's standing values; a run changes them by passing a
modified copy (``dataclasses.replace``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from agentlend.functions.pricing import RISK_RATES, RISK_UPLIFTS


@dataclass(frozen=True)
class EligibilityPolicy:
    """Roster window and the ten eligibility rules of stage one."""

    roster_start: date = date(2021, 4, 1)
    min_user_key: int = 3036
    days_per_month: float = 30.44
    vintage_months: float = 3
    long_vintage_months: float = 6
    gtv_months: int = 3
    gtv_threshold: float = 25000
    min_emi_paid: int = 12
    max_overdue_days: int = 30


@dataclass(frozen=True)
class BureauPolicy:
    """The three credit-bureau rules of stage two (amounts in whole units)."""

    max_overdue: int = 0
    max_recent_writeoff: int = 0
    max_old_writeoff: int = 5000


@dataclass(frozen=True)
class OfferTerms:
    """Constant fields of an offer record."""

    product: str = "BNPL"
    pre_approved: str = "Y"
    risk_score: int = 0
    top_up_roi: str = "17"
    fixed_min_amount: int = 15000


@dataclass(frozen=True)
class PricingTerms:
    """Top-up loan pricing."""

    rates: dict = field(default_factory=lambda: dict(RISK_RATES))
    uplifts: dict = field(default_factory=lambda: dict(RISK_UPLIFTS))
    share: float = 0.4
    cap: float = 20000
    floor: float = 10000
    fee_pct: float = 1.18
    tenures: tuple = (6, 12)


DEFAULT_AS_OF = date(2023, 10, 24)
DEFAULT_OFFER_DATE = date(2023, 10, 31)
DEFAULT_PRICING_DATE = date(2023, 10, 31)
