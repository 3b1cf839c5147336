"""Risk scores against what happened next, and on small histories made up for the tests."""

from __future__ import annotations

import os
from datetime import date

import pytest
from builders import SNAPSHOTS, snap
from pyspark.sql import functions as F

from agentlend.operators.lateness import risk_scores
from agentlend.sources.tables import SNAPSHOTS as SNAPSHOT_TABLE
from agentlend.sources.tables import read_table

SCORED, NEXT = date(2023, 9, 30), date(2023, 10, 24)


def scores(df) -> dict[str, float]:
    return {r["urn"]: r["score"] for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_borrowers_score_higher_and_the_mean_is_right(spark, data_dir, scale):
    snapshots = read_table(spark, os.path.join(data_dir, scale), SNAPSHOT_TABLE)
    got = scores(risk_scores(snapshots, SCORED))
    late = {r["urn"]: r["late"] for r in snapshots.where(F.col("snapshot_date") == NEXT).groupBy("urn").agg((F.max("overdue_days") > 30).alias("late")).collect()}
    known = sorted((score, late[urn]) for urn, score in got.items() if late.get(urn) is not None)
    punctual = wins = 0.0
    level, at_level = None, [0, 0]
    for score, is_late in [*known, (2.0, False)]:
        if score != level:
            wins += at_level[1] * (punctual + at_level[0] / 2)  # ties count half
            punctual += at_level[0]
            level, at_level = score, [0, 0]
        at_level[is_late] += 1
    fell_late = sum(is_late for _, is_late in known)
    assert fell_late >= 100 and wins / fell_late / punctual >= 0.88
    assert abs(sum(score for score, _ in known) - fell_late) / len(known) <= 0.03


def test_later_and_repeated_rows_change_no_score(spark, data_dir):
    snapshots = read_table(spark, os.path.join(data_dir, "sf0.001"), SNAPSHOT_TABLE)
    past = snapshots.where(F.col("snapshot_date") <= SCORED)
    got = scores(risk_scores(snapshots, SCORED))
    later = snapshots.where(F.col("snapshot_date") > SCORED).withColumn("overdue_days", F.lit(99).cast("long"))
    assert got == scores(risk_scores(past, SCORED)) == scores(risk_scores(past.union(later).union(past), SCORED))
    assert len(set(got.values())) > 10 and all(0 <= s <= 1 for s in got.values())


def test_a_history_with_one_outcome_gives_equal_scores(spark):
    days = [date(2023, 7, 31), date(2023, 8, 31), SCORED]
    rows = [snap(urn, day, overdue=overdue, account=urn) for urn, overdue in (("A", 0), ("B", 5)) for day in days]
    assert scores(risk_scores(spark.createDataFrame(rows, SNAPSHOTS), SCORED)) == {"A": 0.0, "B": 0.0}
    assert scores(risk_scores(spark.createDataFrame(rows[2:3], SNAPSHOTS), SCORED)) == {"A": 0.5}
    assert scores(risk_scores(spark.createDataFrame([], SNAPSHOTS), SCORED)) == {}
