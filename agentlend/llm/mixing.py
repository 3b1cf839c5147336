"""Mix sources to target weights by hash thresholds, without sorting documents.

Each source gets a budget of words.  Whole passes over the source use up most of a budget
larger than the source; the rest is met by the documents whose hash lies under a threshold.
The threshold comes from word totals per source and hash bucket: buckets below the budget are
taken, and only the bucket on the boundary is split into finer buckets, level by level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlend.llm.quality_rules import BLANKS, words_of
from agentlend.llm.storage import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BITS = 10
LEVELS = 3
BROADCAST_SOURCES = 50_000


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source.  ``totals``: one row per source with ``source`` and ``source_size``.

    Sources in code point order, NULL last, take the weights in turn and share all words by weight.
    No target exceeds ``most`` times its source; what that frees goes to the others by weight.
    With sources in order of size over weight, the full ones are a prefix, so running sums find the
    share per weight that uses every word.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    whole = full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    weighed = totals.withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]), (turn + 1).cast("int")))
    share = (F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    # The first source that its share does not fill fixes the share of all from there on.
    level = weighed.withColumn("share", share).withColumn(
        "share", F.when(F.col("share") * F.col("weight") <= most * F.col("source_size"), F.col("share"))
    )
    return level.select(
        "source",
        "source_size",
        F.least(
            (most * F.col("source_size")).cast("double"),
            F.coalesce(F.first("share", ignorenulls=True).over(whole) * F.col("weight"), (most * F.col("source_size")).cast("double")),
        ).alias("target"),
    )


def _prefix(level: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - BITS * level)


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole ``passes``, and the hash ``cut`` under which documents are taken once more."""
    size = F.greatest("source_size", F.lit(1))
    plan = targets.withColumn("passes", F.floor(F.col("target") / size).cast("int")).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size")
    )
    edge = plan.select(F.col("source").alias("of"), "rest", F.lit(0).cast("long").alias("cut"))
    for level in range(1, LEVELS + 1):
        inside = sizes.join(edge, F.col("source").eqNullSafe(F.col("of")))
        if level > 1:  # only the bucket on the boundary is refined
            inside = inside.where(_prefix(level - 1) == F.col("cut"))
        buckets = inside.groupBy("of", "rest", _prefix(level).alias("cut")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("cut"))
        edge = (
            buckets.withColumn("upto", upto)
            .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest")))
            .select("of", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"), "cut", "words")
        )
        edge = stored(edge, "mix-edge")
    # The last bucket is taken when that comes nearer to the budget than leaving it.
    cut = F.col("cut") + F.when(2 * F.col("rest") > F.col("words"), 1).otherwise(0)
    return plan.join(edge.select("of", cut.alias("cut")), F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "passes", F.coalesce("cut", F.lit(0).cast("long")).alias("cut")
    )


def _sized(docs: DataFrame, doc_id: str, source: str, text: str) -> DataFrame:
    return docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        F.col(f"`{source}`").alias("source"),
        F.size(words_of(F.coalesce(F.col(f"`{text}`"), F.lit("")))).cast("long").alias("size"),
        F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("hash"),
    )


def _per_source(thresholds: DataFrame) -> DataFrame:
    """Sources are joined by broadcast while their counted number stays small."""
    return F.broadcast(thresholds) if thresholds.count() <= BROADCAST_SOURCES else thresholds


def _copies() -> Column:
    return F.col("passes") + F.when(_prefix(LEVELS) < F.col("cut"), 1).otherwise(0)


def mixing_report(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Every document with its words, its source's words and target, and the words the mix takes from it.

    A NULL text has no words; a NULL source is a source of its own.  The same rows give the same mix.
    Rows equal in id and text are taken alike, so a source made up of few distinct rows may miss its target.
    """
    sizes = stored(_sized(docs, doc_id, source, text), "mix-sizes")
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-totals")
    thresholds = stored(_thresholds(sizes, source_targets(totals)), "mix-thresholds")
    return sizes.join(_per_source(thresholds), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken")
    )


def mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixed corpus: documents as often as the mix takes them, with their own columns only.

    Documents without words carry nothing to mix and are left out.
    """
    sizes = stored(_sized(docs, doc_id, source, text), "mix-sizes")
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-totals")
    thresholds = stored(_thresholds(sizes, source_targets(totals)), "mix-thresholds")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    rows = docs.select(
        whole,
        F.col(f"`{source}`").alias("source"),
        (F.trim(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(BLANKS)) != "").alias("worded"),
        F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("hash"),
    ).where("worded")
    return (
        rows.join(_per_source(thresholds), F.col("source").eqNullSafe(F.col("of")))
        .select("doc", F.explode(F.array_repeat(F.lit(1), _copies())))
        .select("doc.*")
    )
