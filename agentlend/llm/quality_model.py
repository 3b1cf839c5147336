"""Quality scores from a Gaussian kernel over document statistics.

Random Fourier features turn the kernel into a linear model.  Every partition of the labelled rows sums its part of
the normal equations, the parts are added up in two steps, and one small solve gives the ridge weights.
Isotonic regression on rows held apart from that fit turns raw scores into probabilities.

A NULL or empty text has statistics of zero and is scored like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlend.llm.quality_rules import with_measures
from agentlend.llm.storage import stored

STATISTICS = (
    "log_words", "repeated_words", "symbols_per_word", "shouts_per_word", "stop_words", "duplicate_lines",
    "mean_word_length", "words_per_line",
)
FEATURES = 256
WIDTH = 2.0
RIDGE = 1e-3
BINS = 400
GROUPS = 32


def statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    df = with_measures(docs, text)
    values = {
        "log_words": F.log1p("n_words") / 3,
        "mean_word_length": F.col("mean_word_length") / 4,
        "words_per_line": F.log1p(F.col("n_words") / F.greatest("n_lines", F.lit(1))) / 3,
        # Shares near zero tell most, so they are stretched there.
        **{c: 2 * F.sqrt(c) for c in ("repeated_words", "symbols_per_word", "shouts_per_word", "duplicate_lines")},
        "stop_words": 8 * F.least("stop_words", F.lit(0.5)),
    }
    return df.select(F.col(f"doc.`{doc_id}`").alias("doc_id"), F.array(*[values[c] for c in STATISTICS]).alias("x"))


def _fourier(x: pa.Array) -> np.ndarray:
    """Cosine features whose inner products approximate the kernel, and a constant."""
    random = np.random.default_rng(7)
    waves = random.normal(size=(len(STATISTICS), FEATURES)) / WIDTH
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    rows = np.asarray(x.flatten()).reshape(-1, len(STATISTICS))
    return np.hstack([np.cos(rows @ waves + phases) * np.sqrt(2 / FEATURES), np.ones((len(rows), 1))])


def _equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for batch in batches:
        z = _fourier(batch.column("x"))
        total += z.T @ np.column_stack([z, batch.column("y").to_numpy()])
    yield pa.record_batch({"sums": pa.array([total.tobytes()], pa.binary())})


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((FEATURES + 1) * (FEATURES + 2))
    for batch in batches:
        for part in batch.column("sums"):
            total += np.frombuffer(part.as_buffer())
    yield pa.record_batch({"sums": pa.array([total.tobytes()], pa.binary())})


def ridge_weights(labelled: DataFrame) -> np.ndarray:
    """Weights of the linear model for rows (x, y); the driver receives at most ``GROUPS`` partial sums."""
    parts = labelled.mapInArrow(_equations, "sums binary").repartition(GROUPS).mapInArrow(_added, "sums binary").collect()
    total = np.sum([np.frombuffer(p.sums) for p in parts], axis=0).reshape(FEATURES + 1, FEATURES + 2)
    rows = max(total[-1, -2], 1)
    return np.linalg.solve(total[:, :-1] + RIDGE * rows / FEATURES * np.eye(FEATURES + 1), total[:, -1])


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence: neighbours that fall are pooled into their mean."""
    pools: list[list[float]] = []
    for value, count in zip(values, counts, strict=True):
        pools.append([value, count, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, n, m = pools.pop()
            u, k, j = pools.pop()
            pools.append([(u * k + v * n) / (k + n), k + n, j + m])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _scored(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = _fourier(batch.column("x")) @ weights
            yield pa.record_batch([*batch.columns, pa.array(raw)], [*batch.schema.names, "raw"])

    return rows.mapInArrow(score, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", raw double")


def quality_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    ``labels`` holds doc_id and quality (1 good, 0 not).  A fifth of the ids, by CRC-32, is held out: their labels
    are never read.  Another fifth calibrates and the rest fits the weights.
    """
    rows = stored(statistics(docs, doc_id, text), "quality-statistics")
    fold: Column = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    known = labels.select("doc_id", F.col("quality").cast("double").alias("y")).where("y IS NOT NULL").where(fold != 0)
    known = stored(rows.join(known, "doc_id").select(fold.alias("fold"), "x", "y"), "quality-labelled")
    weights = ridge_weights(known.where("fold != 1"))
    place = F.floor(F.least(F.greatest(F.col("raw") + 0.5, F.lit(0.0)), F.lit(1.999)) * (BINS / 2)).cast("int")
    bins = _scored(known.where("fold = 1"), weights).groupBy(place.alias("bin")).agg(F.avg("y").alias("y"), F.count("y").alias("n")).orderBy("bin").collect()
    if bins:
        level = isotonic(np.array([b.y for b in bins]), np.array([b.n for b in bins], float))
        at = (np.array([b.bin for b in bins]) + 0.5) * 2 / BINS - 0.5
    else:  # nothing to calibrate on: raw scores stand
        at, level = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.clip(np.interp(_fourier(batch.column("x")) @ weights, at, level), 0, 1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return rows.mapInArrow(calibrate, "doc_id long, score double").select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
