"""How loans fall behind: risk scores of borrowers, time until a loan is first late, and loans that end written off."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlend.functions.columns import dpd_bucket, is_live_status
from agentlend.operators.loans import next_snapshot_date, snapshot_dates

LATE_DAYS = 30
WRITTEN_OFF, CLOSED = "written_off", "closed"

# ------------------------------------------------------------------ risk scores

#: What a borrower's history is summed up in.  Each figure counts in powers of two up to a highest level, so there
#: are few thousand different histories however many borrowers there are.
RISK_LEVELS = {"live": 6, "late_now": 4, "late_before": 4, "overdue_before": 4, "worst": 7}


def _risk_history(snapshots: DataFrame, until: date) -> DataFrame:
    """Per customer and snapshot up to ``until``: levels of the history so far, and lateness in the next snapshot."""
    loans = (
        snapshots.where(F.col("urn").isNotNull() & (F.col("snapshot_date") <= F.lit(until)))
        .select("urn", "snapshot_date", "account_no", is_live_status("account_status").alias("live"), "overdue_days", "max_overdue_days")
        .distinct()
    )
    per_date = loans.groupBy("urn", "snapshot_date").agg(
        F.count_if("live").alias("live"),
        F.count_if(F.col("overdue_days") > LATE_DAYS).alias("late_now"),
        F.count_if((F.col("overdue_days") > 0) & (F.col("overdue_days") <= LATE_DAYS)).alias("overdue_now"),
        F.coalesce(F.max("max_overdue_days"), F.lit(0)).alias("worst"),
        F.count("overdue_days").alias("known"),
    )
    dates = Window.partitionBy("urn").orderBy("snapshot_date")
    earlier = dates.rowsBetween(Window.unboundedPreceding, -1)
    history = per_date.withColumns({
        "late_before": F.coalesce(F.sum("late_now").over(earlier), F.lit(0)),
        "overdue_before": F.coalesce(F.sum("overdue_now").over(earlier), F.lit(0)) + F.col("overdue_now"),
        "seen": F.lead("snapshot_date").over(dates),
        "late_next": F.when(F.lead("known").over(dates) > 0, (F.lead("late_now").over(dates) > 0).cast("double")),
    })

    def level(name: str, highest: int) -> Column:
        return F.least(F.floor(F.log2(F.greatest(F.col(name), F.lit(0)) + 1)), F.lit(highest)).cast("double").alias(name)

    return history.select("urn", "snapshot_date", "seen", "late_next", *[level(*item) for item in RISK_LEVELS.items()])


def risk_scores(snapshots: DataFrame, score_date: date) -> DataFrame:
    """Each customer's chance, from 0 to 1, of a loan over 30 days past due in the snapshot after ``score_date``.

    A logistic regression on how earlier histories went on in the next snapshot, up to ``score_date``.  Equal
    histories are counted first, so it is fitted to few weighted rows, always in the same order.  Where the past
    holds late or punctual customers only, all get the same score; without any past that is 0.5.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    history = _risk_history(snapshots, score_date)
    following = next_snapshot_date(snapshot_dates(snapshots.where(F.col("snapshot_date") <= F.lit(score_date))))
    past = history.where(F.col("late_next").isNotNull() & (F.col("seen") == following))
    counted = past.groupBy("late_next", *RISK_LEVELS).agg(F.count(F.lit(1)).cast("double").alias("customers"))
    rows = [tuple(r) for r in counted.orderBy("late_next", *RISK_LEVELS).collect()]
    scored = history.where(F.col("snapshot_date") == F.lit(score_date))
    outcomes = {r[0] for r in rows}
    if len(outcomes) < 2:
        return scored.select("urn", F.lit(outcomes.pop() if outcomes else 0.5).alias("score"))
    table = snapshots.sparkSession.createDataFrame(pd.DataFrame(rows, columns=counted.columns)).coalesce(1)
    vectors = VectorAssembler(inputCols=list(RISK_LEVELS), outputCol="features").transform(table)
    model = LogisticRegression(labelCol="late_next", weightCol="customers", maxIter=200, tol=1e-9).fit(vectors)
    odds = F.lit(float(model.intercept))
    for name, weight in zip(RISK_LEVELS, model.coefficients.toArray(), strict=True):
        odds = odds + F.col(name) * F.lit(float(weight))
    return scored.select("urn", (1 / (1 + F.exp(-odds))).alias("score"))


# ------------------------------------------------------------------ time until the first late snapshot


def first_lateness_survival(snapshots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Share of loans never late so far, by product, quarter of disbursal and months since disbursal.

    The product-limit estimate: each month's share of loans at risk that stay on time, multiplied up.  Loans
    still running or closed count for as long as they are seen.  A loan that was already running before the
    first snapshot is followed from its second row on, unless it had been late by then.
    """
    dates = snapshot_dates(snapshots)
    earlier_date = next_snapshot_date(dates[::-1])
    rows = (
        snapshots.where(F.col("account_no").isNotNull() & F.col("snapshot_date").isNotNull())
        .repartition("account_no")
        .groupBy("account_no", "snapshot_date")
        .agg(
            F.coalesce(F.max("max_overdue_days") > LATE_DAYS, F.lit(False)).alias("late"),
            F.max(is_live_status("account_status")).alias("live"),
        )
    )
    earlier = Window.partitionBy("account_no").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("was_late", F.max("late").over(earlier))
    fresh = F.col("was_late").isNull() & (F.col("disbursed_date") > earlier_date)
    disbursed = accounts.select("account_no", "product", "disbursed_date")
    at_risk = seen.join(disbursed, "account_no").where(F.col("live") & earlier_date.isNotNull() & (fresh | ~F.col("was_late")))
    month = lambda day: F.year(day) * 12 + F.month(day)
    counts = at_risk.groupBy(
        "product",
        F.trunc("disbursed_date", "quarter").alias("quarter"),
        (month("snapshot_date") - month("disbursed_date")).alias("months"),
    ).agg(F.count(F.lit(1)).alias("at_risk"), F.count_if("late").alias("fell_late"))
    so_far = Window.partitionBy("product", "quarter").orderBy("months").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("on_time_share", F.product(1 - F.col("fell_late") / F.col("at_risk")).over(so_far))


# ------------------------------------------------------------------ loans that end written off


def _end_or_bucket() -> Column:
    status = F.lower(F.trim("account_status"))
    return F.when(status == "written off", WRITTEN_OFF).when(status.contains("close"), CLOSED).otherwise(dpd_bucket("overdue_days"))


def absorbed_share(moves: pd.DataFrame) -> pd.DataFrame:
    """The chance of ever being written off from each state, given counted moves (product, state, to_state, loans).

    Solves one linear equation per state that can lead there; from all others the chance is 0.
    """
    counts = moves.pivot_table(index="state", columns="to_state", values="loans", aggfunc="sum", fill_value=0)
    chance = counts.div(counts.sum(axis=1), axis=0)
    leads = {WRITTEN_OFF}
    while more := {s for s in chance.index if s not in leads and any(chance.at[s, t] > 0 for t in leads & set(chance.columns))}:
        leads |= more
    states = [s for s in chance.index if s in leads]
    share = pd.Series(0.0, index=chance.index)
    if states:
        stay = chance.reindex(columns=states, fill_value=0.0).loc[states].to_numpy(float)
        share[states] = np.linalg.solve(np.eye(len(states)) - stay, chance.loc[states, WRITTEN_OFF].to_numpy(float))
    return pd.DataFrame({"product": moves["product"].iloc[0], "state": share.index, "writeoff_share": share.clip(0, 1).to_numpy()})


def writeoff_forecast(snapshots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per product and overdue state of the latest snapshot: loans, principal, and how much will end written off.

    Loans move between overdue states from one snapshot to the next until they are written off or closed, which
    is final.  The chances of a move are those seen between all neighbouring snapshots of the product.
    """
    dates = snapshot_dates(snapshots)
    rows = (
        snapshots.where(F.col("account_no").isNotNull() & F.col("snapshot_date").isNotNull())
        .repartition("account_no")
        .groupBy("account_no", "snapshot_date")
        .agg(F.max(F.struct(_end_or_bucket().alias("state"), "principal_outstanding")).alias("row"))
        .select("account_no", "snapshot_date", "row.*")
    )
    ordered = Window.partitionBy("account_no").orderBy("snapshot_date")
    moved = rows.withColumns({"to_state": F.lead("state").over(ordered), "to_date": F.lead("snapshot_date").over(ordered)})
    running = moved.where(~F.col("state").isin(WRITTEN_OFF, CLOSED)).join(accounts.select("account_no", "product"), "account_no")
    counts = running.groupBy("product", "state", F.when(F.col("to_date") == next_snapshot_date(dates), F.col("to_state")).alias("to_state")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("snapshot_date") == F.lit(dates[-1] if dates else None)).alias("accounts"),
        F.sum(F.when(F.col("snapshot_date") == F.lit(dates[-1] if dates else None), F.col("principal_outstanding"))).alias("outstanding"),
    )
    shares = counts.where(F.col("to_state").isNotNull()).groupBy("product").applyInPandas(
        absorbed_share, "product string, state string, writeoff_share double"
    )
    today = counts.where("accounts > 0").select(
        "product", "state", "accounts", F.coalesce("outstanding", F.lit(0)).cast("decimal(28,2)").alias("outstanding")
    )
    share = F.coalesce("writeoff_share", F.lit(0.0))
    return today.join(shares, ["product", "state"], "left").select(
        "product", "state", "accounts", "outstanding", share.alias("writeoff_share"),
        (F.col("outstanding").cast("double") * share).alias("expected_writeoff"),
    )
