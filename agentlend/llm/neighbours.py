"""Approximate nearest neighbours by shifted Hilbert curves.

Each curve orders all vectors by the Hilbert key of a random projection, shifted at random.  Spark range-partitions
every ordering into tiles.  A query is compared with the tiles around its own on every curve, by exact cosine in
double precision, and the best of all curves are merged.  Windows are a fixed share of each curve, so recall
does not fall as tables grow.

Equal vectors form one class, searched once; a class keeps its smallest ids, which are all that a result can name.
Vectors that are NULL, zero, or hold NULL or non-finite components take no part, nor do those of another length
than most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlend.llm.storage import stored

CURVES = 12
WINDOW = 0.07  # share of a curve searched on either side
DIMENSIONS = 6
BITS = 10
TILE_ROWS = 4096


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer cells, one row per point."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            on = (x[i] >> level) & 1 == 1
            swap = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(on, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> level) & 1)
    return key


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of doubles, scaled to length one."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _on_curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        unit = _matrix(batch.column("vector"))
        for curve in range(CURVES):
            random = np.random.default_rng(1000 + curve)
            plane = np.linalg.qr(random.normal(size=(unit.shape[1], min(DIMENSIONS, unit.shape[1]))))[0]
            # Coordinates of unit vectors spread over about three standard deviations; the shift moves the grid.
            spread = 3 / math.sqrt(unit.shape[1])
            place = (np.clip(unit @ plane / spread, -1, 1) + 1) / 4 + random.random(plane.shape[1]) / 2
            key = hilbert_keys(np.minimum((place * (1 << BITS)).astype(np.int64), (1 << BITS) - 1))
            yield pa.record_batch(
                [pa.array(np.full(len(key), curve), pa.int32()), pa.array(key, pa.int64()), *batch.columns],
                ["curve", "key", *batch.schema.names],
            )


def _best(k: int):
    """Of the candidates and queries of one tile, each query's nearest k classes."""

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"query": [], "node": [], "ids": [], "score": []}
        if queries.num_rows and candidates.num_rows:
            seek, have = (_matrix(t.column("vector").combine_chunks()) for t in (queries, candidates))
            nodes, ids = candidates.column("node").to_numpy(), candidates.column("ids").to_pylist()
            for first in range(0, len(seek), 512):
                scores = seek[first : first + 512] @ have.T
                for i, row in enumerate(scores):
                    edge = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -2
                    at = np.flatnonzero(row >= edge)
                    at = at[np.lexsort((nodes[at], -row[at]))][:k]
                    found["query"] += [queries.column("node")[first + i].as_py()] * len(at)
                    found["node"] += nodes[at].tolist()
                    found["ids"] += [ids[j] for j in at]
                    found["score"] += np.clip(row[at], -1, 1).tolist()
        kinds = {"query": pa.int64(), "node": pa.int64(), "ids": pa.list_(pa.int64()), "score": pa.float64()}
        return pa.table({n: pa.array(found[n], t) for n, t in kinds.items()})

    return search


def nearest(vectors: DataFrame, queries: str, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every row for which the condition ``queries`` on vec_id holds.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id.
    """
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{embedding}`").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("length"))
    usual = lengths.first()
    rows = rows.where(F.size("vector") == (usual.length if usual else 0)).select("vec_id", "vector", F.expr(queries).alias("asks"))
    # The window keeps the smallest ids of a vector before it shuffles them, however many rows share it.
    ranked = rows.withColumn("at", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("at") <= k + 1)
    classes = ranked.groupBy("vector").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asking = rows.where("asks").groupBy("vector").agg(F.lit(True).alias("asks"))
    classes = stored(classes.join(asking, "vector", "left").select("node", "ids", "vector", F.coalesce("asks", F.lit(False)).alias("asks")), "ann-classes")
    total = classes.count()
    tiles = max(2 * CURVES, math.ceil(total * CURVES / TILE_ROWS))
    lines = classes.mapInArrow(_on_curves, "curve int, key long, node long, ids array<long>, vector array<float>, asks boolean")
    lines = stored(lines.repartitionByRange(tiles, "curve", "key", "node").withColumn("tile", F.spark_partition_id()), "ann-tiles")
    ends = lines.groupBy("curve").agg(F.min("tile").alias("low"), F.max("tile").alias("high"))
    reach = F.ceil((F.col("high") - F.col("low") + 1) * WINDOW).cast("int")
    span = F.sequence(F.greatest(F.col("tile") - reach, "low"), F.least(F.col("tile") + reach, "high"))
    # So many queries meet in a tile that they are dealt in parts, each with a copy of the tile.
    parts = max(1, math.ceil(lines.where("asks").count() * 2 * WINDOW / CURVES / TILE_ROWS))
    part = F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int")
    seek = lines.where("asks").join(F.broadcast(ends), "curve").select("curve", F.explode(span).alias("tile"), part.alias("part"), "node", "vector")
    have = lines.select("curve", "tile", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "node", "ids", "vector")
    seek, have = seek.toDF(*seek.columns), have.toDF(*have.columns)  # both come from one table: name the columns apart
    keys = ["curve", "tile", "part"]
    near = (
        seek.groupBy(*keys).cogroup(have.groupBy(*keys))
        .applyInArrow(_best(k + 1), "query long, node long, ids array<long>, score double")
        .groupBy("query", "node").agg(F.max(F.struct("score", "ids")).alias("best"))
    )
    order = Window.partitionBy("query").orderBy(F.desc("best.score"), "node")
    near = near.withColumn("at", F.row_number().over(order)).where(F.col("at") <= k + 1)
    near = near.select("query", F.explode("best.ids").alias("vec_id"), F.col("best.score").alias("score"))
    owners = rows.where("asks").join(classes.where("asks").select("node", "vector"), "vector").select(F.col("vec_id").alias("query_id"), "node")
    named = owners.join(near, F.col("node") == F.col("query")).where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return named.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
