"""Phrases of two to four words that occur together more often than their parts would suggest, by stripes.

A stripe belongs to a prefix of up to three words and counts the words that follow it.  The stripe of the
empty prefix counts single words, so its total is the length of the corpus, and every phrase's count is an
entry of one stripe.  Tasks build stripes of their own texts; these merge entry by entry.  A merged stripe is
kept as rows, so even that of a very common word never has to fit into one task.

A phrase cannot be frequent unless its words and pairs of words are.  So passes over the texts first count words
by hash, then pairs of frequent words, then longer phrases of frequent pairs, and set one bit for each frequent hash
in a bitmap of fixed size.  These counts travel as four bytes each, in lists of hashes that begin alike.  The last pass builds stripes of what the bitmap allows.  Hashes that share a bit, or a
corpus that sets very many, let more phrases through to be counted exactly; none is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agentlend.llm.storage import stored
from agentlend.llm.text_hash import mixed, run_hashes

LONGEST = 4
#: Sizes of the phrases that are counted by hash in one pass.
PASSES = ((1,), (2,), (3, 4))
LEAST = 30
HELD = 80  # percent of a phrase's count that a longer phrase around it needs to replace it
BITS = 1 << 26
_PARTS = 1 << 16  # the first 16 bits of a hash choose the list it travels in
_MOST = 255  # counts by hash stop here, which tells frequent from rare all the same
_CHUNK_BYTES = 1 << 20
_HASHES = 1 << 20  # hashes that a task gathers before it counts them
_COUNTS = 1 << 21  # distinct hashes that a task counts before it hands them on
_ENTRIES = 100_000  # stripe entries that a task gathers before it hands them on
_SLICE = 1 << 15
#: What each byte is: 0 part of a word, 1 blank, 2 the end of a piece, which no phrase crosses.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
#: Whether an A-Z byte becomes a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = hashes // np.uint64((1 << 64) // BITS)
    return (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Words:
    """The words of a run of texts in one language: where they lie, their hashes, and which share a piece."""

    def __init__(self, chars: np.ndarray, edges: np.ndarray, lang: str):
        self.chars = _LOWER[chars]
        kind = _KIND[chars]
        inside = kind == 0
        first = np.zeros(len(chars) + 1, bool)
        first[edges] = True  # a word never runs from one text into the next
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1] | first[1:-1]
        end[:-1] &= ~inside[1:] | first[1:-1]
        self.starts, self.ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        self.piece = np.cumsum((kind == 2) | first[:-1], dtype=np.int64)[self.starts]
        seed = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))
        self.hashes = mixed(run_hashes(self.chars, self.starts, self.ends) ^ seed)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words within a piece."""
        at = np.arange(max(0, len(self.hashes) - size + 1))
        if size > 1:
            at = at[self.piece[at] == self.piece[at + size - 1]]
        out = self.hashes[at]
        for i in range(1, size):
            out = mixed(out * np.uint64(3) + self.hashes[at + i])
        return at, out

    def promising(self, size: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those whose words (of pairs) or pairs (of longer ones) all have their bit set."""
        at, hashes = self.phrases(size)
        if size == 1:
            return at, hashes
        part = min(2, size - 1)
        places, parts = self.phrases(part)
        good = np.zeros(len(self.hashes), bool)
        good[places] = _is_set(bits, parts)
        kept = np.logical_and.reduce([good[at + i] for i in range(size - part + 1)])
        return at[kept], hashes[kept]

    def text(self, first: int, size: int) -> list[bytes]:
        return self.chars[self.starts[first] : self.ends[first + size - 1]].tobytes().split()


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """Words of the batch's texts, by language and in runs of bounded size (or one text)."""
    for begin in range(0, batch.num_rows, 1000):
        part = batch.slice(begin, 1000)
        langs = part.column("lang").to_pylist()
        for lang in dict.fromkeys(langs):
            texts = part.column("t").filter(pa.array([x == lang for x in langs])).cast(pa.large_string())
            offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            first = 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK_BYTES, "right")) - 1)
                if offsets[last] > offsets[first]:
                    yield lang, Words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], lang)
                first = last


def _small(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices that take little memory to hand over."""
    return (batch.slice(first, _SLICE) for first in range(0, batch.num_rows, _SLICE))


def _summed(counts: list[np.ndarray]) -> np.ndarray:
    """One count for each hash, in order.  A count is a number: 40 bits of the hash, then 8 of how often it occurs."""
    every = np.sort(np.concatenate(counts))
    if not len(every):
        return every
    hashes = every >> 8
    first = np.flatnonzero(np.diff(hashes, prepend=-1))
    return hashes[first] << 8 | np.minimum(np.add.reduceat(every & _MOST, first), _MOST)


def _lists(counts: np.ndarray) -> pa.RecordBatch:
    """Ordered counts as one list for each part, without the bits that name the part."""
    part = counts >> 32
    first = np.flatnonzero(np.diff(part, prepend=-1))
    values = (counts & 0xFFFFFFFF).astype(np.uint32).view(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(counts)), pa.int32()), pa.array(values))
    return pa.record_batch({"part": pa.array(part[first], pa.int32()), "counts": lists})


def _bits(counts: np.ndarray, least: int) -> pa.RecordBatch:
    """The parts of the bitmap in which the frequent ones of these counts set bits."""
    width = BITS // _PARTS
    bits = np.unique((counts[counts & _MOST >= min(least, _MOST)] >> 8) // ((1 << 40) // BITS))
    parts, row = np.unique(bits // width, return_inverse=True)
    out = np.zeros((len(parts), width), np.uint8)
    out[row, bits % width] = 1
    packed = np.packbits(out, axis=1, bitorder="little")
    return pa.record_batch({"part": pa.array(parts, pa.int32()), "bits": pa.array([r.tobytes() for r in packed], pa.binary())})


def _frequent(texts: DataFrame, sizes: tuple[int, ...], bits: np.ndarray, least: int) -> np.ndarray:
    """``bits`` with those of all phrases of ``sizes`` that occur ``least`` times."""
    known = texts.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, new = [np.empty(0, np.int64)], 0
        for batch in batches:
            for _, words in _runs(batch):
                for size in sizes:
                    hashes = words.promising(size, known.value)[1]
                    counts.append((hashes >> np.uint64(24)).astype(np.int64) << 8 | 1)
                    new += len(hashes)
                if new > max(_HASHES, len(counts[0])):
                    counts, new = [_summed(counts)], 0
                    if len(counts[0]) > _COUNTS:
                        yield from _small(_lists(counts[0]))
                        counts = [np.empty(0, np.int64)]
        yield from _small(_lists(_summed(counts)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.empty(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                part, lists = batch.column("part").to_numpy().astype(np.int64) << 32, batch.column("counts")
                values = lists.flatten().to_numpy().view(np.uint32).astype(np.int64)
                counts = _summed([counts, np.repeat(part, lists.value_lengths().to_numpy()) | values])
                whole = np.searchsorted(counts, part[-1])  # more of the last part may follow
                yield _bits(counts[:whole], least)
                counts = counts[whole:]
        yield _bits(counts, least)

    lists = texts.mapInArrow(count, "part int, counts array<int>").repartition("part").sortWithinPartitions("part")
    out = bits.reshape(_PARTS, -1).copy()
    for row in lists.mapInArrow(merge, "part int, bits binary").collect():  # 65536 rows of 128 bytes at most
        out[row.part] |= np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def _stripes(texts: DataFrame, least: int) -> DataFrame:
    """Rows (lang, prefix, next, n) of the merged stripes.  In the empty prefix's, a NULL stands for all rare words."""
    found = np.zeros(BITS // 8, np.uint8)
    for sizes in PASSES:
        found = _frequent(texts, sizes, found, least)
    bits = texts.sparkSession.sparkContext.broadcast(found)

    def handed_on(stripes: dict) -> pa.RecordBatch:
        nexts = [list(s) for s in stripes.values()]
        return pa.record_batch({
            "lang": pa.array([lang for lang, _ in stripes], pa.string()),
            "prefix": pa.array([prefix.decode() for _, prefix in stripes], pa.string()),
            "next": pa.array([[w and w.decode() for w in ws] for ws in nexts], pa.list_(pa.string())),
            "n": pa.array([list(s.values()) for s in stripes.values()], pa.list_(pa.int64())),
        })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes: dict[tuple[str, bytes], dict[bytes | None, int]] = {}
        entries = 0
        for batch in batches:
            for lang, words in _runs(batch):
                rare = stripes.setdefault((lang, b""), {})
                rare[None] = rare.get(None, 0) + int((~_is_set(bits.value, words.hashes)).sum())
                for size in range(1, LONGEST + 1):
                    at, hashes = words.promising(size, bits.value)
                    allowed = _is_set(bits.value, hashes)
                    _, first, n = np.unique(hashes[allowed], return_index=True, return_counts=True)
                    for i, times in zip(at[allowed][first].tolist(), n.tolist(), strict=True):
                        *prefix, following = words.text(i, size)
                        stripe = stripes.setdefault((lang, b" ".join(prefix)), {})
                        before = stripe.get(following, 0)
                        stripe[following] = before + times
                        entries += not before
                if entries > _ENTRIES:
                    yield from _small(handed_on(stripes))
                    stripes, entries = {}, 0
        if stripes:
            yield from _small(handed_on(stripes))

    built = texts.mapInArrow(count, "lang string, prefix string, next array<string>, n array<long>")
    # One string a row takes less room on the way than three.  Words hold no tabs, so the parts can be told apart.
    entry = built.select("lang", "prefix", F.explode(F.arrays_zip("next", "n")).alias("e"))
    entry = entry.select(F.concat_ws("\t", "prefix", F.coalesce("e.next", F.lit("")), "lang").alias("entry"), "e.n")
    merged = entry.groupBy("entry").agg(F.sum("n").alias("n"))
    merged = merged.select("n", F.split("entry", "\t", 3).alias("parts"))
    return merged.select(
        F.col("parts")[2].alias("lang"), F.col("parts")[0].alias("prefix"), F.nullif(F.col("parts")[1], F.lit("")).alias("next"), "n"
    )


def phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, held: int = HELD, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    A-Z count as a-z.  Words are separated by blanks and tabs; phrases never cross ``.,;:!?`` or a line end.  A
    phrase that occurs ``a`` >= ``least`` times is cut where its parts, occurring ``l`` and ``r`` times, give the
    lowest floor(2000000 * a / (l + r)), its score.  A phrase is left out where a longer one around it has at least
    ``held`` percent of its count.  ``n`` counts the language's words.  Equal scores are ordered by ``a``, then by
    phrase.  A NULL language is ``und``; NULL, empty and blank texts hold no words; repeated rows count each time.
    """
    texts = docs.select(
        F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("t")
    )
    stripes = _stripes(texts, least).where((F.col("n") >= least) | (F.col("prefix") == ""))
    words = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    stripes = stored(stripes.select("lang", "prefix", "next", "n", words.alias("phrase")), "phrase-stripes")
    totals = stripes.where("prefix = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    counts = stripes.where(F.col("next").isNotNull() & (F.col("n") >= least)).select("lang", "phrase", F.col("n").alias("a"), "prefix")
    found = counts.where("prefix != ''")

    after_first = F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)")
    inner = found.select("lang", "a", F.explode(F.array("prefix", after_first)).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = found.select("lang", "phrase", "a").join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < held * F.col("a"))
    )

    cuts = free.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(F.split("phrase", " ")) - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("(CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0))) DIV CAST(l + r AS DECIMAL(19, 0))")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )
