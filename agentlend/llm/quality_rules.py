"""Rule-based quality filter: text measures and a threshold table, compiled into Spark expressions.

Words are runs of characters other than space and the control characters tab to carriage
return.  A NULL text has no words and fails.  Long texts are read whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
SHOUTS = "!?"
STOP_WORDS = (
    "the of and to in is that for it on with as are this was be by from or at an a "
    "der die und den von zu das mit sich des auf ist im dem nicht ein eine für "
    "de la que el en y los del se las por un para con una su no es "
    "le les et des du est dans qui une au pour pas sur"
).split()

#: A document passes when every measure lies between its bounds; None leaves a side open.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "n_words": (50, None),
    "repeated_words": (None, 0.5),
    "symbols_per_word": (None, 0.3),
    "shouts_per_word": (None, 0.2),
    "stop_words": (0.02, None),
    "duplicate_lines": (None, 0.5),
    "mean_word_length": (2, 15),
}


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    trimmed = F.trim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: its own columns in the struct ``doc``, and the measures beside it.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words inside a three-word window that occurs again in the text) are counts;
    the other measures are ratios of them, 0 where there is nothing to divide.
    """
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.coalesce(text, F.lit("")).alias("t"))
    df = df.withColumn("words", words_of(F.col("t")))
    df = df.withColumns({
        "n": F.size("words"),
        "lines": F.filter(F.split("t", "\n"), lambda x: F.trim(x, F.lit(BLANKS)) != ""),
        "windows": F.when(
            F.size("words") >= 3,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - 3),
                lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    })
    # Sorting hashes with their positions brings equal windows together.
    df = df.withColumn("pairs", F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i")))))
    df = df.withColumn(
        "meets",
        F.when(
            F.size("pairs") > 1,
            F.filter(F.sequence(F.lit(0), F.size("pairs") - 2), lambda k: F.get("pairs", k)["h"] == F.get("pairs", k + 1)["h"]),
        ).otherwise(F.array().cast("array<int>")),
    )
    at = lambda k: F.get("pairs", k)["i"]
    df = df.withColumn(
        "repeats", F.sort_array(F.array_distinct(F.flatten(F.transform("meets", lambda k: F.array(at(k), at(k + 1))))))
    ).withColumn("marks", F.regexp_replace("t", f"[^{SYMBOLS}{SHOUTS}]+", ""))
    df = df.select(
        "doc",
        "t",
        F.col("n").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_of(F.col("marks"), SYMBOLS).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(
            F.transform(
                "repeats", lambda p, k: F.least(F.lit(3).cast("long"), F.coalesce(F.get("repeats", k + 1) - p, F.lit(3).cast("long")))
            ),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        ).alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        count_of(F.col("marks"), SHOUTS).alias("n_shouts"),
    )
    n = F.col("n_words")
    return df.withColumns({
        "repeated_words": _ratio(F.col("n_repeat_words"), n),
        "symbols_per_word": _ratio(F.col("n_symbols"), n),
        "shouts_per_word": _ratio(F.col("n_shouts"), n),
        "stop_words": _ratio(F.col("n_stop_words"), n),
        "duplicate_lines": _ratio(F.col("n_dup_lines"), F.col("n_lines")),
        "mean_word_length": _ratio(F.col("word_chars"), n),
    })


def passes(thresholds: dict[str, tuple[float | None, float | None]] | None = None) -> Column:
    """The threshold table as one condition over the measures."""
    verdict = F.lit(True)
    for measure, (low, high) in (THRESHOLDS if thresholds is None else thresholds).items():
        if low is not None:
            verdict &= F.col(measure) >= low
        if high is not None:
            verdict &= F.col(measure) <= high
    return verdict


def quality_filter(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with their own columns only.

    The row number in the condition keeps Spark from moving it below the measures, where each would be computed anew.
    """
    judged = with_measures(docs, text).select("doc", passes().alias("kept"), F.monotonically_increasing_id().alias("row"))
    return judged.where(F.col("kept") & (F.col("row") >= 0)).select("doc.*")


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and verdict for every document."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return with_measures(docs, text).select(
        F.col(f"doc.`{doc_id}`").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & passes()).alias("kept"),
    )
