"""The agent roster as of a date, and its vintage labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlend.functions.columns import vintage_6m_flag, vintage_bucket, vintage_days
from agentlend.policy import EligibilityPolicy

ROSTER_COLUMNS = ("user_key", "branch_name", "branch_code", "mobile_number", "onboard_date", "urn")


def onboard_date(ts: str = "approved_on") -> F.Column:
    """Calendar date of the onboarding approval."""
    return F.to_date(F.col(ts))


def agent_roster(agents: DataFrame, as_of: date, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Agents at or above the key floor approved between the roster start and ``as_of``.

    Both bounds are inclusive and compare calendar dates, so an approval late on
    the as-of day is in; a missing approval date is out.
    """
    d = onboard_date()
    return agents.where(
        (F.col("user_key") >= policy.min_user_key) & d.between(F.lit(policy.roster_start), F.lit(as_of))
    ).select("user_key", "branch_name", "branch_code", "mobile_number", d.alias("onboard_date"), "urn")


def roster_by_date(
    agents: DataFrame, as_of_dates: Sequence[date], policy: EligibilityPolicy = EligibilityPolicy()
) -> DataFrame:
    """The roster of each as-of date, one row per (as_of, agent), in a single scan.

    Each agent is expanded to the as-of dates whose window holds its approval
    date; with one date this is the plain roster plus an ``as_of`` column.
    """
    dates = sorted(set(as_of_dates))
    d = onboard_date()
    candidates = agents.where(
        (F.col("user_key") >= policy.min_user_key) & d.between(F.lit(policy.roster_start), F.lit(dates[-1]))
    ).select(*[c if c != "onboard_date" else d.alias("onboard_date") for c in ROSTER_COLUMNS])
    if len(dates) == 1:
        return candidates.withColumn("as_of", F.lit(dates[0]))
    as_of = F.explode(F.filter(F.array(*[F.lit(x) for x in dates]), lambda x: x >= F.col("onboard_date")))
    return candidates.select(*ROSTER_COLUMNS, as_of.alias("as_of"))


def with_vintage(roster: DataFrame, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Add ``vintage_6m`` and ``vintage_bucket`` from the ``as_of`` and ``onboard_date`` columns."""
    return roster.withColumns(
        {
            "vintage_6m": vintage_6m_flag("as_of", "onboard_date", policy.long_vintage_months, policy.days_per_month),
            "vintage_bucket": vintage_bucket("as_of", "onboard_date", policy.vintage_months, policy.days_per_month),
        }
    )


def agent_vintage(agents: DataFrame, as_of: date, policy: EligibilityPolicy = EligibilityPolicy()) -> DataFrame:
    """Vintage labels per roster agent, with the day count they come from."""
    roster = agent_roster(agents, as_of, policy).withColumn("as_of", F.lit(as_of))
    return with_vintage(roster, policy).select(
        "user_key",
        "onboard_date",
        vintage_days("as_of", "onboard_date").alias("vintage_days"),
        "vintage_bucket",
        "vintage_6m",
    )
