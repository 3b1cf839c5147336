"""Exact duplicates through a minimal perfect hash of the texts already known.

The distinct digests of earlier documents are dealt to shards by their own bits.  Every shard has a minimal
perfect hash: digest number i of n gets a slot from 0 to n - 1 of its own.  The slot holds the full digest, the
document that stays and the number of copies.  A later digest is known only if the slot it leads to holds the same
32 bytes; it then joins that slot's group.  Digests that the index does not hold are grouped among themselves.

Documents are reduced to distinct digests before any lookup, so a text held by very many rows is one row there.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlend.llm.storage import stored
from agentlend.llm.text_hash import mixed
from agentlend.operators.joins import left_join_keyed

SHARD = 1 << 16  # digests of a shard, on average
#: Texts with more than one in so many of all rows are joined by broadcast; there are fewer of them than this.
COMMON = 1000
_INDEX = "shard long, levels array<binary>, digests binary, keep_ids array<long>, sizes array<long>"
_GROUPS = "digest binary, keep_id long, group_size long"


class PerfectHash:
    """Slots for distinct digests, given as rows of four 64-bit words.

    Each level is a bit array.  A digest that is alone on its bit there owns it, the others go on to the next level.
    A digest's slot is the number of owned bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels

    @classmethod
    def of(cls, digests: np.ndarray) -> PerfectHash:
        levels = []
        while len(digests):
            size = 8 * (len(digests) // 4 + 1)
            bit = cls._bit(digests, len(levels), size)
            alone = np.bincount(bit, minlength=size) == 1
            levels.append(alone)
            digests = digests[~alone[bit]]
        return cls(levels)

    @staticmethod
    def _bit(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = mixed(np.array([level + 1], np.uint64))
        return (mixed(digests[:, level % 4] ^ salt) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; one that is not in the hash gets any slot, or -1."""
        out = np.full(len(digests), -1)
        left, before = np.arange(len(digests)), 0
        for level, owned in enumerate(self.levels):
            bit = self._bit(digests[left], level, len(owned))
            hit = owned[bit]
            out[left[hit]] = before + np.cumsum(owned)[bit[hit]] - 1
            before += int(owned.sum())
            left = left[~hit]
        return out


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)


def _shard(digest: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(shards)).alias("shard")


def digest(text: str) -> Column:
    """SHA-256 of the text with A-Z lower-cased; NULL counts as empty."""
    lower = F.translate(F.coalesce(F.col(f"`{text}`"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lower, 256))


def distinct_digests(rows: DataFrame) -> DataFrame:
    """Every digest once, with the greatest id that holds it and its number of rows."""
    return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def build_index(known: DataFrame, shards: int) -> DataFrame:
    """One row per shard: the perfect hash of its digests, and what each slot holds."""

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        words = _words(rows["digest"])
        hashed = PerfectHash.of(words)
        order = np.argsort(hashed.slots(words))
        return pa.table({
            "shard": pa.array([key[0].as_py()], pa.int64()),
            "levels": pa.array([[np.packbits(level).tobytes() for level in hashed.levels]], pa.list_(pa.binary())),
            "digests": pa.array([words[order].tobytes()], pa.binary()),
            "keep_ids": pa.array([rows["keep_id"].take(order).to_pylist()], pa.list_(pa.int64())),
            "sizes": pa.array([rows["group_size"].take(order).to_pylist()], pa.list_(pa.int64())),
        })

    return known.withColumn("shard", _shard("digest", shards)).groupBy("shard").applyInArrow(build, _INDEX)


def merge_into_index(index: DataFrame, fresh: DataFrame, shards: int) -> DataFrame:
    """All groups of equal texts, known and fresh, as (digest, keep_id, group_size)."""

    def merge(index: pa.Table, fresh: pa.Table) -> pa.Table:
        fresh = fresh.select(["digest", "keep_id", "group_size"])
        if not len(index):
            return fresh
        row = {name: index[name][0] for name in ("levels", "digests", "keep_ids", "sizes")}
        held = np.frombuffer(row["digests"].as_py(), "<u8").reshape(-1, 4)
        keep, sizes = row["keep_ids"].as_py(), np.array(row["sizes"].as_py())
        levels = [np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool) for bits in row["levels"].as_py()]
        words = _words(fresh["digest"])
        slots = PerfectHash(levels).slots(words)
        known = (slots >= 0) & (held[slots] == words).all(axis=1)
        for slot, other in zip(slots[known].tolist(), fresh["keep_id"].filter(pa.array(known)).to_pylist(), strict=True):
            keep[slot] = max((x for x in (keep[slot], other) if x is not None), default=None)
        sizes[slots[known]] += fresh["group_size"].to_numpy()[known]
        groups = pa.table({
            "digest": pa.array([d.tobytes() for d in held], pa.binary()), "keep_id": pa.array(keep, pa.int64()), "group_size": sizes,
        })
        return pa.concat_tables([groups, fresh.filter(pa.array(~known)).cast(groups.schema)])

    fresh = fresh.withColumn("shard", _shard("digest", shards))
    return index.groupBy("shard").cogroup(fresh.groupBy("shard")).applyInArrow(merge, _GROUPS)


def exact_duplicates(docs: DataFrame, known: Column | str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the one that stays of all with its text: doc_id, keep_id, group_size, kept, text_sha256.

    ``known`` is a condition on the documents' columns that tells which of them the index is built from, as when
    earlier deliveries have been indexed and a new one arrives.  It decides where work is done, never the result.
    Texts are equal when they are identical after lower-casing A-Z; NULL equals empty.  The greatest id stays, on
    all rows that share it.  Rows without an id stay only where no row of their text has one.
    """
    known = F.coalesce(F.expr(known) if isinstance(known, str) else known, F.lit(False))
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), digest(text).alias("digest"), known.alias("known"))
    rows = stored(rows, "text-digests")
    total = rows.count()
    shards = total // SHARD + 1
    index = stored(build_index(distinct_digests(rows.where("known")), shards), "digest-index")
    groups = merge_into_index(index, distinct_digests(rows.where("NOT known")), shards)
    sha = F.lower(F.hex("digest"))
    repeated = stored(groups.where("group_size > 1").select(sha.alias("rest"), "keep_id", "group_size"), "text-groups")
    common = repeated.where(F.col("group_size") > total / COMMON)
    common = common.select(F.col("rest").alias("text_sha256"), F.col("keep_id").alias("common_id"), F.col("group_size").alias("common_size"))
    found = rows.select("doc_id", sha.alias("text_sha256")).join(F.broadcast(common), "text_sha256", "left")
    found = found.withColumn("rest", F.when(F.col("common_size").isNull(), F.col("text_sha256")))
    found = left_join_keyed(found, repeated.where(F.col("group_size") <= total / COMMON), ["rest"], "rest")
    size = F.coalesce("common_size", "group_size", F.lit(1).cast("long"))
    keep = F.when(size == 1, F.col("doc_id")).otherwise(F.coalesce("common_id", "keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), size.alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"
    )
