"""Positions of regular-expression matches in a text column, with built-in Spark functions.

``regexp_extract_all`` gives the matches and ``split`` the text between them, so a match
starts where the lengths before it add up to.  Positions count code points from 0; ends are
exclusive.  Patterns must never match an empty string, and must not backtrack over long runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 128


def _sum(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, x: total + x)


def with_spans(df: DataFrame, text: str, patterns: dict[str, tuple[str, str | None]], around: int = 0) -> DataFrame:
    """Add one array column per pattern, named as the pattern, of its leftmost non-overlapping matches.

    ``patterns`` maps a column name to (pattern, needle): rows whose text lacks the needle, in
    any case, are not searched.  Elements are structs of start, end, value, and the ``around``
    code points before and after.  ``text`` must hold no NULL.
    """
    none = F.array().cast("array<string>")
    steps: list[dict[str, Column]] = [{}, {}, {}, {}, {}]
    for name, (pattern, needle) in patterns.items():
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        if needle is not None:
            found = F.when(F.lower(text).contains(needle), found).otherwise(none)
        for step, columns in zip(steps, _steps(name, text, pattern, found, none, around), strict=True):
            step.update(columns)
    kept = [F.col(f"`{c}`") for c in df.columns]
    for step in steps[:-1]:
        df = df.withColumns(step)
    return df.select(*kept, *[c.alias(name) for name, c in steps[-1].items()])


def _steps(name: str, text: str, pattern: str, found: Column, none: Column, around: int) -> list[dict[str, Column]]:
    """Columns to add one after another; each step reads those before it, so nothing is computed twice."""
    hits, gaps, sizes, blocks = (f"{name}_{part}" for part in ("hits", "gaps", "sizes", "blocks"))
    # The gap before each match and the match before that gap; their running total is where the match starts.
    size = F.transform(hits, lambda _, i: F.length(F.get(gaps, i)) + F.coalesce(F.length(F.get(hits, i - 1)), F.lit(0)))
    # Sums by block keep the running total linear in the number of matches.
    last = F.floor((F.size(hits) - 1) / BLOCK).cast("int")
    block = F.transform(F.sequence(F.lit(0), last), lambda b: _sum(F.slice(sizes, b * BLOCK + 1, F.lit(BLOCK))))

    def span(value: Column, i: Column) -> Column:
        b = F.floor(i / BLOCK).cast("int")
        start = _sum(F.slice(blocks, F.lit(1), b)) + _sum(F.slice(sizes, b * BLOCK + 1, i - b * BLOCK + 1))
        fields = [start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value")]
        if around:
            fields += [
                F.right(F.get(gaps, i), F.lit(around)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(around)).alias("after"),
            ]
        return F.struct(*fields)

    return [
        {hits: found},
        {gaps: F.when(F.size(hits) > 0, F.split(text, pattern, -1)).otherwise(none)},
        {sizes: size},
        {blocks: F.when(F.size(hits) > 0, block)},
        {name: F.transform(hits, span)},
    ]


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
