"""Pack tokenized documents into sequences of fixed length by bounded-space online best fit.

A fixed number of sequences is open at a time.  Each piece goes to the open sequence it fills best.
When it fits none and all places are taken, the fullest open sequence closes.  The open sequences
hang under their free space, and the bits of one integer tell which amounts of free space occur.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 2048
OPEN = 256
_KNOWN_WORDS = 400_000
_PORTION_BYTES = 1 << 20
_PIECES_AT_ONCE = 1000
_WORDS_AT_ONCE = 1000
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_is_plain = re.compile(f"[{_LETTERS}]+").fullmatch
# All ASCII punctuation but "|", which follows a letter in special tokens.
_LETTER_THEN_MARK = f"([0-9{_LETTERS}])([!-/:-@\\[-`{{}}~])"
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class BestFit:
    """Places for pieces in sequences, of which at most ``most`` are open."""

    def __init__(self, length: int, most: int = OPEN):
        self.length, self.most = length, most
        self.by_space: dict[int, list[int]] = {}
        self.spaces = 0  # bit s: some open sequence has s tokens free
        self.open = self.begun = 0

    def _take(self, space: int) -> int:
        places = self.by_space[space]
        sequence = places.pop()
        if not places:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece of ``size`` tokens, and its offset there."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            sequence, space = self.begun, self.length
            self.begun += 1
        rest = space - size
        if rest:
            if self.open == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space.setdefault(rest, []).append(sequence)
            self.spaces |= 1 << rest
            self.open += 1
        return sequence, self.length - space


class WordIds:
    """The ids of texts, with every distinct word encoded once.

    The vocabulary joins no characters across white space, nor a letter or digit with the punctuation after it,
    and reads A-Z as a-z.  (Letters outside Latin-1 may end in a mark once normalised, so these are left whole.)
    It gives the last token of a run of letters a suffix of its own.
    Known words and their ids lie in a few flat arrays, since an object for each would take ten times the memory.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # The same model for words of Latin-1 letters, which need neither normalising nor splitting.
        self.plain = Tokenizer(self.tokenizer.model)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), as_bytes])
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word[[i for token, i in self.plain.get_vocab().items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, np.int64)  # word i has the ids from ends[i] to ends[i + 1]

    def _learn(self, new: pa.Array) -> None:
        """Encode new words; plain ones many at a time, as their last tokens tell where they end."""
        words, found = new.to_pylist(), {}
        plain = [w for w in words if _is_plain(w)]
        other = [w for w in words if not _is_plain(w)]
        for first in range(0, len(plain), _WORDS_AT_ONCE):
            some = plain[first : first + _WORDS_AT_ONCE]
            ids = np.array(self.plain.encode_batch_fast([" ".join(some).lower()], add_special_tokens=False)[0].ids, "<u4")
            edges = [0, *(4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()]
            joined = ids.tobytes()
            found.update(zip(some, (joined[a:b] for a, b in pairwise(edges)), strict=True))
        for word, coded in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            found[word] = np.array(coded.ids, "<u4").tobytes()
        ids = [found[w] for w in words]
        self.words = pa.concat_arrays([self.words, new])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(i) // 4 for i in ids])])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin and end."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens are read only as they are written
            texts = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _LETTER_THEN_MARK, r"\1 \2"))
        coded = split.flatten().dictionary_encode()
        known = pc.index_in(coded.dictionary, value_set=self.words)
        if known.null_count and len(self.words) + known.null_count > _KNOWN_WORDS:
            self._forget()
            known = pc.index_in(coded.dictionary, value_set=self.words)
        place = known.fill_null(0).to_numpy().astype(np.int64)
        if known.null_count:
            new = known.is_null()
            place[new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(known.null_count)
            self._learn(coded.dictionary.filter(new))
        word = place[coded.indices.to_numpy()]
        starts, sizes = self.ends[word], np.diff(self.ends)[word]
        ends = np.cumsum(sizes)
        # The place of every id among those of the known words.
        at = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        edges = np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return self.ids[at], edges


def _portions(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of bounded size, or of one text, each with the index of its first."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + _PORTION_BYTES, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def pieces(docs: DataFrame, tokenizer: str, doc_id: str, text: str, length: int = LENGTH) -> DataFrame:
    """Every document's token ids with the end mark 0, cut only where longer than ``length``.

    The ids are little-endian 32-bit numbers in one binary value, which is cheaper to shuffle than a list.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(tokenizer)
        for batch in batches:
            texts = batch.column("t").cast(pa.large_string()).fill_null("")
            for first, portion in _portions(texts):
                ids, edges = encoder.encode(portion)
                ids, edges = np.insert(ids, edges[1:], 0), edges + np.arange(len(edges))
                rows = []
                for key, begin, end in zip(batch.column("id").slice(first, len(portion)).to_pylist(), edges[:-1], edges[1:], strict=True):
                    for k, start in enumerate(range(begin, end, length)):
                        own = ids[start : min(start + length, end)].tobytes()
                        rows.append((key, k, start - begin, len(own) // 4, zlib.crc32(own), own))
                names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
            pa.default_memory_pool().release_unused()  # workers wait for their next task, and would keep it meanwhile

    return docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("t")).mapInArrow(cut, f"{_PIECES}, ids binary")


def packed(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Every piece with its sequence, its offset there and its token ids.

    The pieces of a sequence, joined by offset, are its tokens.  Pieces are shuffled into partitions that adaptive
    execution sizes, each packed in an order fixed by hash so that a task run again gives the same sequences.
    A NULL text is an end mark alone.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, task = BestFit(length), TaskContext.get().partitionId()
        for part in (b.slice(k, _PIECES_AT_ONCE) for b in batches for k in range(0, len(b), _PIECES_AT_ONCE)):
            *known, ids = part.columns
            sizes = part.column("length").to_pylist()
            sequence, offset = zip(*map(bins.place, sizes), strict=True)
            flat = pa.array(np.frombuffer(b"".join(ids.to_pylist()), "<i4"))
            lists = pa.ListArray.from_arrays(np.cumsum([0, *sizes]).astype(np.int32), flat)
            columns = [*known, pa.array([(task << 40) + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()), lists]
            yield pa.record_batch(columns, [*part.schema.names[:-1], "sequence_id", "offset", "ids"])

    cut = pieces(docs, tokenizer, doc_id, text, length)
    order = [F.xxhash64("doc_id", "piece", "ids_crc32"), "doc_id", "piece", "ids_crc32", "start", "length"]
    dealt = cut.repartition(F.xxhash64("doc_id", "piece")).sortWithinPartitions(*order)
    return dealt.mapInArrow(pack, f"{_PIECES}, sequence_id long, offset long, ids array<int>")
