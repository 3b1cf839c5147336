"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

A signature needs only two permutations of the hash space: one scatters the shingles, the other,
shifted by a constant for each coordinate, orders them.  Documents that agree on all coordinates
of a band share a bucket.

Documents with equal sets form one class, and only its smallest id goes on, so exact copies cost
nothing.  In a bucket each member is first compared with the smallest one.  Only members outside
the bucket's main component are then compared with the rest, so large groups of copies never
produce all their pairs.

Full sets are fetched only for pairs whose sketches allow the similarity.  One sketch holds bits of the
signature.  The other holds, for each of 1024 cells, whether an odd number of shingles falls there: the
cells in which two documents differ never outnumber the shingles in which they differ, so it loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlend.llm.components import components
from agentlend.llm.storage import stored
from agentlend.llm.text_hash import mixed, shingles, word_hashes

BANDS = 40
ROWS = 6
SIMILARITY = 80  # percent
#: Bits kept of each signature coordinate.  Sketches of documents that are 80 % similar differ in 96 of their 960 bits
#: on average, with a deviation of 14; fewer than one pair in a million exceeds the limit.
SKETCH_BITS = 4
SKETCH_LIMIT = 165
SIGNATURE_WORDS = BANDS * ROWS * SKETCH_BITS // 64
PARITY_WORDS = 16
_SLICE = 1 << 16
#: Members of a bucket that one task compares with as many others; larger buckets are split into such blocks.
BLOCK = 1024


def _signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes and sketches of non-empty shingle sets, one row per set."""
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    first = 0
    while first < len(sets):
        last, total = first, 0
        while last < len(sets) and (total == 0 or total + len(sets[last]) <= _SLICE):
            total += len(sets[last])
            last += 1
        scattered = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *(len(s) for s in sets[first : last - 1])])
        x, y = np.empty_like(scattered), np.empty_like(scattered)
        for k in range(BANDS * ROWS):
            np.add(scattered, np.uint32(k * 0x9E3779B1 & 0xFFFFFFFF), out=x)
            np.right_shift(x, 16, out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(0x7FEB352D), out=x)
            np.right_shift(x, 15, out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(0x846CA68B), out=x)
            out[first:last, k] = np.minimum.reduceat(x, starts)
        first = last
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :] * np.ones((len(sets), 1), np.uint64)
    for row in range(ROWS):
        bands = mixed(bands * np.uint64(31) + out[:, row::ROWS].astype(np.uint64))
    few = (mixed(out.astype(np.uint64)) & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.uint8)
    bits = np.unpackbits(few[:, :, None], axis=2)[:, :, 8 - SKETCH_BITS :]
    few = np.packbits(bits.reshape(len(sets), -1), axis=1).view(np.int64)
    return bands.view(np.int64), np.hstack([few, _parities(sets)])


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """One bit for each cell of the hash space: whether an odd number of the set's shingles lies in it."""
    out = np.zeros((len(sets), PARITY_WORDS), np.uint64)
    for row, hashes in zip(out, sets, strict=True):
        cells = (hashes & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64)
        odd = (np.bincount(cells, minlength=64 * PARITY_WORDS) & 1).astype(np.uint8)
        row[:] = np.packbits(odd).view(np.uint64)
    return out.view(np.int64)


def _each_set(batch: pa.RecordBatch, size: int) -> Iterator[list[np.ndarray]]:
    for _, words, bounds in word_hashes(batch.column("t"), lower=True):
        yield [shingles(words[a:b], size) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), pa.array(flat.view(np.int64)))


def _described(docs: DataFrame, size: int) -> DataFrame:
    """id, number of shingles, a hash of the whole set, the band hashes and the sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for sets in _each_set(batch, size):
                full = [s for s in sets if len(s)]
                bands, sketches = map(iter, _signatures(full) if full else ((), ()))
                yield pa.record_batch({
                    "id": batch.column("id").slice(first, len(sets)),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "whole": pa.array([int(mixed(s).sum().view(np.int64)) if len(s) else None for s in sets], pa.int64()),
                    "bands": _lists([next(bands) if len(s) else np.empty(0, np.int64) for s in sets]),
                    "sketch": _lists([next(sketches) if len(s) else np.empty(0, np.int64) for s in sets]),
                })
                first += len(sets)

    return docs.mapInArrow(describe, "id long, n long, whole long, bands array<long>, sketch array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for sets in _each_set(batch, size):
                yield pa.record_batch({"id": batch.column("id").slice(first, len(sets)), "set": _lists(sets)})
                first += len(sets)

    return docs.mapInArrow(describe, "id long, set array<long>")


def _may_link() -> Column:
    """Whether sketches and sizes of a pair (sketch, n, sketch_2, n_2) allow it to be similar enough."""

    def differing(first: int, words: int) -> Column:
        return sum(F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("sketch_2", F.lit(i)))) for i in range(first, first + words))

    shingles_apart = differing(SIGNATURE_WORDS, PARITY_WORDS)
    return ((100 + SIMILARITY) * shingles_apart <= (100 - SIMILARITY) * (F.col("n") + F.col("n_2"))) & (
        differing(0, SIGNATURE_WORDS) <= SKETCH_LIMIT
    )


@contextmanager
def _early_filters(spark: SparkSession) -> Iterator[None]:
    """Let Spark filter the large side of a join before its shuffle whatever the sizes of both sides."""
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    wanted = {"applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1g"}
    before = {name: spark.conf.get(prefix + name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(prefix + name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(prefix + name, value)


def _linked(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    wanted = pairs.select("a").union(pairs.select("b")).groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("uses"))
    # Stored, so that Spark knows its size: it is broadcast while small, and a Bloom filter of it thins the texts beyond that.
    # Spark builds such a filter only from a side that has a condition.
    wanted = stored(wanted, "near-wanted").where("uses > 0")
    with _early_filters(texts.sparkSession):
        sets = stored(_sets(texts.join(wanted, "id", "left_semi"), size), "near-sets")
    left = sets.select(F.col("id").alias("a"), F.col("set").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("set").alias("y"))
    common = F.size(F.array_intersect("x", "y")).cast("long")
    union = F.size("x") + F.size("y") - common
    return stored(pairs.join(left, "a").join(right, "b").where(100 * common >= SIMILARITY * union).select("a", "b"), "near-links")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id reachable over links) and kept.

    Documents link when their sets of ``size``-word shingles, A-Z lower-cased, overlap by 80 % or more.
    NULL, empty and blank texts link with nothing.  Rows that share an id count as one document.
    """
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("t"))
    rows = stored(_described(texts, size), "near-signatures")
    classes = stored(rows.where("n > 0").groupBy("whole", "n").agg(F.min("id").alias("node")), "near-classes")
    of_class = (F.col("id") == F.col("node")) & (F.col("whole") == F.col("w")) & (F.col("n") == F.col("m"))
    nodes = rows.join(classes.select("node", F.col("whole").alias("w"), F.col("n").alias("m")), of_class)
    nodes = stored(nodes.select("node", "n", "bands", "sketch"), "near-nodes")
    slots = nodes.select("node", F.explode("bands").alias("slot"))
    shared = slots.groupBy("slot").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(slots.join(shared, "slot").where("node != head").select("slot", "head", "node", "members"), "near-buckets")
    sketches = nodes.select("node", "n", "sketch")
    heads = sketches.select(F.col("node").alias("head"), F.col("n").alias("n_2"), F.col("sketch").alias("sketch_2"))
    pairs = members.select("head", "node").distinct().join(sketches, "node").join(heads, "head").where(_may_link())
    links = _linked(stored(pairs.select(F.col("head").alias("a"), F.col("node").alias("b")), "near-pairs"), texts, size)
    labels = components(links)
    left_over = stored(_left_over(members, labels, sketches), "near-pairs")
    if not left_over.isEmpty():
        labels = components(links.union(_linked(left_over, texts, size)))
    found = classes.join(labels.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left").select(
        "whole", "n", F.coalesce("label", "node").alias("label")
    )
    component = F.coalesce("label", "id")
    return rows.select("id", "n", "whole").join(found, ["whole", "n"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _left_over(members: DataFrame, labels: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs that share a bucket but no component, as far as their sketches allow a link.

    Both sides of a large bucket are split into blocks, and every two blocks meet under a key of their own.
    """
    seen = members.where("members > 2").join(labels.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left")
    seen = stored(seen.select("slot", "node", F.coalesce("label", "node").alias("label")), "near-members")
    sizes = seen.groupBy("slot", "label").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("slot").agg(F.max(F.struct("size", "label")).alias("top"), F.count(F.lit(1)).alias("labels"), F.sum("size").alias("rows"))
    main = main.where("labels > 1").select("slot", F.col("top.label").alias("main"), F.ceil(F.col("rows") / BLOCK).alias("blocks"))
    split = stored(seen.join(main, "slot").join(sketches, "node"), "near-split")
    own, each = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rest = split.where("label != main").withColumn("block", own).withColumn("block_2", each)
    other = split.withColumn("block_2", own).withColumn("block", each)
    other = other.select("slot", "block", "block_2", *[F.col(c).alias(f"{c}_2") for c in ("node", "label", "n", "sketch")])
    once = (F.col("label_2") == F.col("main")) | (F.col("node") < F.col("node_2"))
    near = rest.join(other, ["slot", "block", "block_2"]).where((F.col("label") != F.col("label_2")) & once & _may_link())
    return near.select(F.least("node", "node_2").alias("a"), F.greatest("node", "node_2").alias("b")).distinct()


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5) -> DataFrame:
    """The documents less all but the smallest id of each group of near duplicates.

    Rows that share an id, or have none, are judged one by one; of those with equal id and shingles one stays.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(f"`{doc_id}`").cast("long").alias("id"))
    if not rows.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1 OR id IS NULL").isEmpty():
        return _without_near_rows(rows, text, size)
    dropped = near_duplicates(docs, doc_id, text, size).where("NOT kept").select("doc_id")
    return rows.join(dropped, F.col("id") == F.col("doc_id"), "left_anti").select("doc.*")


def _without_near_rows(docs: DataFrame, text: str, size: int) -> DataFrame:
    """The same by numbers given to the rows (doc, id) in the order of their ids."""
    salted = docs.withColumn("salt", F.xxhash64(F.monotonically_increasing_id()))
    order = [F.col("id").asc_nulls_last(), F.col("salt").asc()]  # the salt spreads an id that very many rows share
    ordered = salted.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(ordered.withColumn("row", F.monotonically_increasing_id()).drop("salt"), "near-rows")
    found = near_duplicates(rows.select("row", F.col(f"doc.`{text}`").alias("text")), "row", "text", size)
    # Texts without words link with nothing, so their repeats are found by id.
    blank = found.where("n_shingles = 0").select(F.col("doc_id").alias("row")).join(rows.select("row", "id"), "row").where("id IS NOT NULL")
    first = blank.groupBy("id").agg(F.min("row").alias("first"))
    again = blank.join(first, F.col("row") == F.col("first"), "left_anti").select("row")
    dropped = found.where("NOT kept").select(F.col("doc_id").alias("row")).union(again)
    return rows.join(dropped, "row", "left_anti").select("doc.*")
