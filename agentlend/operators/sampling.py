"""Reproducible per-branch audit samples.

Each agent gets a pseudo-random key from a seeded hash of its id, and the
sample of a branch is the ``k`` agents with the smallest keys.  Rather than
ranking a whole branch in one task (one branch holds a quarter of the agents),
keys are first counted per (branch, key range); only the one key range per
branch that straddles the cut is ranked, and that range holds a tiny share of
the branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 16


def audit_sample(
    rows: DataFrame, seed: int, percent: int = 5, group: str = "branch_code", key: str = "user_key"
) -> DataFrame:
    """Exactly ``ceil(percent * n / 100)`` distinct rows per group of ``n``, chosen at random by ``seed``.

    The size is computed in whole numbers, so 5% of 60 is exactly 3.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    keyed = rows.withColumns({"_h": h, "_r": F.shiftright(h, 64 - RANGE_BITS)})
    counts = keyed.groupBy(group, "_r").agg(F.count(F.lit(1)).alias("_c"))
    per_group = Window.partitionBy(group)
    running = Window.partitionBy(group).orderBy("_r").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (
        counts.withColumn("_k", F.floor((F.sum("_c").over(per_group) * F.lit(percent) + F.lit(99)) / F.lit(100)))
        .withColumn("_cum", F.sum("_c").over(running))
        .withColumn("_need", F.least(F.col("_c"), F.col("_k") - (F.col("_cum") - F.col("_c"))))
        .where(F.col("_need") > 0)
        .select(group, "_r", "_c", "_need")
    )
    picked = keyed.join(ranges, [group, "_r"])
    whole = picked.where(F.col("_need") == F.col("_c"))
    straddle = picked.where(F.col("_need") < F.col("_c"))
    rank = F.row_number().over(Window.partitionBy(group, "_r").orderBy("_h", key))
    cut = straddle.withColumn("_rank", rank).where(F.col("_rank") <= F.col("_need")).drop("_rank")
    return whole.unionByName(cut).select(*rows.columns)
