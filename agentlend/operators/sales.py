"""Operators over the agents' sales feed.

The feed has any number of rows per agent and month, labelled by month text
(``Oct-23``).  Every aggregate here groups before it joins, so the roster is
joined to one row per agent (or agent-month) rather than to raw sales rows,
and partial aggregation absorbs agents that carry most of the volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlend.functions.periods import label_month_start, month_label, month_labels_for, period_starts

AMOUNT = "itd_amount"
# Type of a sum of amounts; a sum of partial sums is cast back to it (exact, as the total is the same).
SUM_TYPE = "decimal(28,2)"


def _label_sum(label: str) -> F.Column:
    """Sum of the label month's amounts, other months counting 0.

    An agent with rows only in other months therefore gets 0, and NULL only
    when all of its rows are in this month with no amount.
    """
    return F.sum(F.when(F.col("year_date") == F.lit(label), F.col(AMOUNT)).otherwise(F.lit(0)))


def _gtv_slots(dates: Sequence[date], months: int) -> dict[str, str]:
    labels = sorted({lab for d in dates for lab in month_labels_for(d, months)})
    return {lab: f"_s{i}" for i, lab in enumerate(labels)}


def monthly_gtv_wide(txns: DataFrame, as_of_dates: Sequence[date], months: int = 3) -> DataFrame:
    """One row per agent with one conditional sum per distinct month label the dates need.

    Stays partitioned by ``user_key`` from its aggregate, so a join on
    ``user_key`` does not shuffle it again; ``gtv_columns`` picks each as-of
    date's months from it.
    """
    slot = _gtv_slots(as_of_dates, months)
    return txns.groupBy("user_key").agg(*[_label_sum(lab).alias(col) for lab, col in slot.items()])


def gtv_columns(as_of_dates: Sequence[date], months: int = 3, as_of: str = "as_of") -> dict[str, F.Column]:
    """``gtv_m<i>`` columns chosen from ``monthly_gtv_wide`` by the row's as-of date."""
    dates = sorted(set(as_of_dates))
    slot = _gtv_slots(dates, months)
    out = {}
    for i in reversed(range(months)):
        if len(dates) == 1:
            out[f"gtv_m{i}"] = F.col(slot[month_labels_for(dates[0], months)[i]])
            continue
        expr = None
        for d in dates:
            pick = F.col(slot[month_labels_for(d, months)[i]])
            expr = (F.when if expr is None else expr.when)(F.col(as_of) == F.lit(d), pick)
        out[f"gtv_m{i}"] = expr
    return out


def monthly_gtv_by_date(txns: DataFrame, as_of_dates: Sequence[date], months: int = 3) -> DataFrame:
    """Per agent and as-of date, sales of the as-of month and the months before it.

    One pass over the feed: one conditional sum per distinct label, then one row
    per (user_key, as_of) with ``gtv_m<i>`` for ``i`` months back.
    """
    dates = sorted(set(as_of_dates))
    wide = monthly_gtv_wide(txns, dates, months)
    rows = F.array(*[F.struct(F.lit(d).alias("as_of")) for d in dates])
    picks = [c.alias(n) for n, c in gtv_columns(dates, months).items()]
    return wide.select("*", F.inline(rows)).select("user_key", "as_of", *picks)


def monthly_gtv(txns: DataFrame, as_of: date, months: int = 3) -> DataFrame:
    """Sales per agent for the as-of month and the months before it, one column each."""
    cols = [f"gtv_m{i}" for i in reversed(range(months))]
    return monthly_gtv_by_date(txns, [as_of], months).select("user_key", *cols)


def with_month_start(txns: DataFrame) -> DataFrame:
    """Add ``month_start``, the first day of the label month (labels read as 20yy)."""
    return txns.withColumn("month_start", label_month_start(F.col("year_date")))


def txn_dedup(txns: DataFrame) -> DataFrame:
    """One row per transaction id; re-sent rows are identical copies."""
    return txns.dropDuplicates(["txn_id"])


def late_txns(txns: DataFrame) -> DataFrame:
    """Rows posted on or after the first day of the month after their label month."""
    m = with_month_start(txns)
    posted = F.to_date(F.col("booked_at"))
    return m.where(posted >= F.add_months(F.col("month_start"), 1)).select(
        "txn_id",
        "user_key",
        "year_date",
        "booked_at",
        F.datediff(posted, F.last_day(F.col("month_start"))).alias("days_late"),
    )


def orphan_txns(txns: DataFrame, agents: DataFrame) -> DataFrame:
    """Sales volume per agent key that has no roster row."""
    # Labels are rebuilt from the earliest and latest label month, so the
    # aggregate keeps only fixed-width buffers and stays a hash aggregate.
    per_key = with_month_start(txns).groupBy("user_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(AMOUNT).alias("gtv"),
        F.min("month_start").alias("_first"),
        F.max("month_start").alias("_last"),
    )
    return per_key.join(agents.select("user_key"), "user_key", "left_anti").select(
        "user_key", "rows", "gtv", month_label(F.col("_first")).alias("first_label"),
        month_label(F.col("_last")).alias("last_label"),
    )


def agent_month_totals(txns: DataFrame) -> DataFrame:
    """Per (user_key, year_date): total, row count and whether any sale was positive."""
    return txns.groupBy("user_key", "year_date").agg(
        F.sum(AMOUNT).alias("gtv"),
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col(AMOUNT) > 0).alias("has_sale"),
    )


def branch_monthly_gtv(txns: DataFrame, agents: DataFrame) -> DataFrame:
    """Sales per branch and month: total, rows, active agents, largest agent total.

    Sales are reduced to agent-months before the roster join, so the join and
    the branch aggregate see one row per agent-month however skewed the feed.
    """
    per_agent = agent_month_totals(txns).join(agents.select("user_key", "branch_code"), "user_key")
    return per_agent.groupBy("branch_code", "year_date").agg(
        F.sum("gtv").cast(SUM_TYPE).alias("gtv"),
        F.sum("rows").alias("rows"),
        F.count(F.when(F.col("has_sale"), F.lit(1))).alias("active_agents"),
        F.max("gtv").alias("max_agent_gtv"),
    )


def gtv_rolling_3m(txns: DataFrame, through: date, window_months: int = 3) -> DataFrame:
    """Monthly sales per agent with a trailing average, for every month of the feed.

    Months run from the agent's first label month to the month of ``through``;
    a month without rows has total 0.  Each agent's few dozen month totals are
    gathered into one map, expanded to the dense month sequence, and averaged
    with a row window over the agent, so no join is needed.
    """
    end = F.lit(through.replace(day=1))
    monthly = (
        with_month_start(txns)
        .where(F.col("month_start").isNotNull() & (F.col("month_start") <= end))
        .groupBy("user_key", "month_start")
        .agg(F.sum(AMOUNT).alias("gtv"), F.count(F.lit(1)).alias("rows"))
    )
    per_agent = monthly.groupBy("user_key").agg(
        F.min("month_start").alias("first_month"),
        F.map_from_entries(F.collect_list(F.struct("month_start", "gtv"))).alias("by_month"),
    )
    dense = per_agent.select(
        "user_key",
        "by_month",
        F.explode(F.sequence(F.col("first_month"), end, F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    )
    filled = dense.select(
        "user_key",
        "month_start",
        F.when(
            F.map_contains_key("by_month", F.col("month_start")), F.element_at("by_month", F.col("month_start"))
        )
        .otherwise(F.lit(0).cast("decimal(28,2)"))
        .alias("gtv"),
    )
    w = Window.partitionBy("user_key").orderBy("month_start").rowsBetween(-(window_months - 1), 0)
    return filled.withColumn("avg_3m", F.avg(F.col("gtv").cast("double")).over(w))


def onboarding_cohort_gtv(agents: DataFrame, txns: DataFrame) -> DataFrame:
    """Sales by onboarding cohort month and whole months since onboarding."""
    cohorts = agents.where(F.col("approved_on").isNotNull()).select(
        "user_key", F.trunc(F.to_date("approved_on"), "month").alias("cohort")
    )
    per_agent_month = (
        with_month_start(txns).groupBy("user_key", "month_start").agg(F.sum(AMOUNT).alias("gtv"))
    )
    joined = per_agent_month.join(cohorts, "user_key")
    months_since = F.months_between(F.col("month_start"), F.col("cohort")).cast("int")
    # Each agent has one cohort and one row per sale month, so a row count is a distinct-agent count.
    return joined.groupBy("cohort", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("agents"), F.sum("gtv").cast(SUM_TYPE).alias("gtv")
    )


def top_branches_by_gtv(txns: DataFrame, agents: DataFrame, as_of: date, n: int = 10) -> DataFrame:
    """The ``n`` branches with the largest sales in the as-of month, ranked."""
    label = month_labels_for(as_of, 1)[0]
    per_agent = txns.where(F.col("year_date") == label).groupBy("user_key").agg(F.sum(AMOUNT).alias("gtv"))
    per_branch = (
        per_agent.join(agents.select("user_key", "branch_code"), "user_key")
        .groupBy("branch_code")
        .agg(F.sum("gtv").cast(SUM_TYPE).alias("gtv"))
        .where(F.col("gtv").isNotNull())
    )
    top = per_branch.orderBy(F.col("gtv").desc(), F.col("branch_code").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("gtv").desc(), F.col("branch_code").asc()))
    return top.select(rank.alias("rank"), "branch_code", "gtv")


def gtv_quantiles_by_branch(txns: DataFrame, agents: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of agent-month sales per branch and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so a branch that
    holds a quarter of the agents is summarised without sorting its values.
    """
    per_agent = (
        txns.groupBy("user_key", "year_date")
        .agg(F.sum(AMOUNT).alias("gtv"))
        .where(F.col("gtv").isNotNull())
        .join(agents.select("user_key", "branch_code"), "user_key")
    )
    q = F.percentile_approx(F.col("gtv").cast("double"), [0.5, 0.9], accuracy)
    return (
        per_agent.groupBy("branch_code", "year_date")
        .agg(F.count(F.lit(1)).alias("agents"), q.alias("q"))
        .select("branch_code", "year_date", "agents", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def growth_factors(arrivals: dict[date, dict[int, Decimal]], as_of: date, months: Sequence[date]) -> list[float]:
    """By how much the known total of each of ``months`` (first days) is still to grow after ``as_of``.

    ``arrivals`` holds, per month and day since its start, what was booked.  The total of earlier months up to day
    a + 1 over that up to day a is the growth on that day; a month grows by all days that lie before it.
    """
    run = as_of.replace(day=1)
    closed = {m: days for m, days in arrivals.items() if m < run}
    last = max((day for days in closed.values() for day in days), default=0)
    by_day = {}
    for day in range(1, last + 1):
        reached = [days for m, days in closed.items() if (as_of - m).days >= day]
        new = sum((days.get(day, 0) for days in reached), Decimal(0))
        if new:
            before = sum((amount for days in reached for at, amount in days.items() if at < day), Decimal(0))
            by_day[day] = float((before + new) / before) if before > 0 else 1.0
    factors = []
    for month in months:
        factor = 1.0
        for day, growth in by_day.items():
            factor *= growth if day > (as_of - month).days else 1.0
        factors.append(factor)
    return factors


def part_month_projection(txns: DataFrame, as_of: date, months: int = 3) -> DataFrame:
    """Each agent's sales of the running month as known and as they will stand, and the projected average.

    Sales are posted for weeks after their month has begun.  How earlier months' totals grew day by day tells by
    how much the known totals will still grow.  Only postings up to ``as_of`` for months up to its own count.
    Repeated rows count each time.  The driver sees one total per month and day of posting.
    """
    start = F.col("month_start")
    known = with_month_start(txns).where((F.to_date("booked_at") <= F.lit(as_of)) & (start <= F.lit(as_of)))
    known = known.withColumn("amount", F.coalesce(F.col(AMOUNT), F.lit(0)))
    day = F.greatest(F.datediff(F.to_date("booked_at"), start), F.lit(0)).alias("day")
    arrivals: dict[date, dict[int, Decimal]] = {}
    for row in known.groupBy("month_start", day).agg(F.sum("amount").alias("amount")).collect():
        arrivals.setdefault(row.month_start, {})[row.day] = row.amount
    recent = period_starts(as_of, months)
    totals = known.groupBy("user_key").agg(
        *[F.sum(F.when(start == F.lit(m), F.col("amount")).otherwise(F.lit(0))).cast(SUM_TYPE).alias(f"_m{i}") for i, m in enumerate(recent)]
    )
    projected = [F.col(f"_m{i}").cast("double") * F.lit(f) for i, f in enumerate(growth_factors(arrivals, as_of, recent))]
    return totals.select(
        "user_key", F.col("_m0").alias("known_m0"), projected[0].alias("projected_m0"), (sum(projected[1:], projected[0]) / months).alias("projected_avg")
    )


def sales_jumps(txns: DataFrame, agents: DataFrame, as_of: date, steady: int = 3, recent: int = 3, ratio: int = 2) -> DataFrame:
    """Those of ``agents`` whose monthly sales have jumped in the last ``recent`` months.

    A series changes after the month where its running total strays furthest from that of equal monthly sales.
    An agent is listed when at least ``steady`` months precede the change and the mean after it is at least
    ``ratio`` times the mean before.
    """
    own = txns.join(agents.select("user_key").distinct(), "user_key", "left_semi")
    every = Window.partitionBy("user_key")
    so_far = every.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    series = gtv_rolling_3m(own, as_of).select("user_key", "month_start", F.coalesce("gtv", F.lit(0)).cast("decimal(24,2)").alias("gtv"))
    series = series.withColumns({
        "k": F.count(F.lit(1)).over(so_far),
        "n": F.count(F.lit(1)).over(every),
        "before": F.sum("gtv").over(so_far).cast("decimal(24,2)"),
        "total": F.sum("gtv").over(every).cast("decimal(24,2)"),
    })
    count = lambda c: c.cast("decimal(6,0)")
    k, n = F.col("k"), F.col("n")
    stray = F.abs(F.col("before") * count(n) - F.col("total") * count(k))
    change = F.max(F.struct(stray.alias("stray"), (-k).alias("first"), "k", "n", "before", "total", "month_start")).alias("change")
    found = series.where(k < n).groupBy("user_key").agg(change).select("user_key", "change.*")
    after = F.col("total") - F.col("before")
    jumped = after * count(k) >= F.col("before") * count((n - k) * ratio)
    return found.where((k >= steady) & (n - k <= recent) & jumped).select(
        "user_key",
        F.add_months("month_start", 1).alias("jump_month"),
        (F.col("before").cast("double") / k).alias("mean_before"),
        (after.cast("double") / (n - k)).alias("mean_after"),
    )
