"""Repair conversations by the cheapest edits, found with an auction for shortest paths.

A repaired conversation has the roles ``(system? (user assistant)+)?``.  Going through its rows, each is kept, gets
another role or is deleted, and rows may be inserted between them.  The possible edits form a lattice: one column
of nodes per row, one node for each role that the last row kept may have.

Every node has a price.  A path grows from a node along an arc whose cost plus the price at its end equals the
node's own price.  Where there is none, the node bids its price up to the least such sum and the path takes a step
back.  When the path reaches a node whose price has settled, all prices on it are exact distances to the end.
Columns settle from the last to the first, so each needs only the four prices behind it.  Arcs whose cost is
the difference of their prices are tight: they make up exactly the cheapest ways, of which the alphabetically
first is then read off in order.

One task reads a conversation row by row, backwards for the prices and forwards for the edits, and holds a single
row at a time, so a conversation of any length fits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlend.llm.storage import stored

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
UNFINISHED = 1  # added where a row that breaks off stays
BLANK, REPEATED, CUT_OFF = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
#: Initial of the last role so far ("-": none), and the initials that may follow it.
FOLLOWS = {"-": "su", "s": "u", "u": "a", "a": "u"}
#: What is still to insert after the last row, and what it costs.
ENDS = {"-": "", "s": INSERT * 2, "u": INSERT, "a": ""}
END_PRICES = tuple(COST[INSERT] * len(ENDS[state]) for state in FOLLOWS)
_SPACE = " \t\n\x0b\x0c\r"


def _spoken(state: str) -> str:
    """The initial, user's or assistant's, that may follow."""
    return FOLLOWS[state][-1]


@lru_cache(maxsize=1 << 16)
def column(initial: str, fault: str, beyond: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Prices of a row's nodes, and from each node the edits up to and including the row's own.

    ``beyond`` holds the prices behind the row.  Nodes are in the order of FOLLOWS.
    """
    after = dict(zip(FOLLOWS, beyond, strict=True))
    price = dict.fromkeys(FOLLOWS, 0)
    settled: set[str] = set()

    def arcs(state: str) -> list[tuple[int, str, str, bool]]:
        """Cost with the price at the end, edit, next state, and whether the row is then done; alphabetical."""
        out = [(COST[DELETE] + after[state], DELETE, state, True), (COST[INSERT] + price[_spoken(state)], INSERT, _spoken(state), False)]
        if fault not in (BLANK, REPEATED):
            extra = UNFINISHED * (fault == CUT_OFF)
            if initial and initial in FOLLOWS[state]:
                out.append((COST[KEEP] + extra + after[initial], KEEP, initial, True))
            out.append((COST[REROLE] + extra + after[_spoken(state)], REROLE, _spoken(state), True))
        return out

    for origin in FOLLOWS:
        path = [] if origin in settled else [origin]
        while path:
            bid, _, towards, done = min(arcs(path[-1]), key=lambda arc: arc[0])
            if price[path[-1]] < bid:
                price[path[-1]] = bid
                if len(path) > 1:
                    path.pop()
            elif done or towards in settled:
                settled.update(path)
                break
            else:
                path.append(towards)

    def first_tight(state: str) -> str:
        _, edit, towards, done = next(arc for arc in arcs(state) if arc[0] == price[state])
        return edit if done else edit + first_tight(towards)

    return tuple(price.values()), tuple(first_tight(state) for state in FOLLOWS)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's fault and its edits from every node; rows come last to first, after a mark if their text is new."""
    current, beyond, new = object(), END_PRICES, False
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["conv"] != current:
                current, beyond = row["conv"], END_PRICES
            if row["kind"] == 0:
                new = True
                continue
            fault = row["fault"] or ("" if new else REPEATED)
            if fault == "" and row["open"]:
                fault = CUT_OFF
            new = False
            prices, edits = column(row["initial"], fault, beyond)
            beyond = tuple(p - min(prices) for p in prices)
            out.append({"conv": row["conv"], "pos": row["pos"], "fault": fault, "edits": edits})
        kinds = pa.struct([("conv", batch.schema.field("conv").type), ("pos", pa.int64()), ("fault", pa.string()), ("edits", pa.list_(pa.string()))])
        yield pa.RecordBatch.from_struct_array(pa.array(out, kinds))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """All edits in order, each with the row it makes or removes.  A conversation begins with edit None."""
    current, state, plan, at = object(), "-", None, -1

    def inserted(edits: str) -> Iterator[dict]:
        nonlocal state
        for edit in edits:
            state = _spoken(state)
            yield {"conv": current, "edit": edit, "role": ROLES[state], "text": "", "fault": "", "source": None}

    for batch in batches:
        for row in batch.to_pylist():
            if row["kind"] == 0:
                yield from inserted(ENDS[state])
                current, state = row["conv"], "-"
                yield {"conv": current, "edit": None, "source": None}
            elif row["kind"] == 1:
                plan = row
            else:
                edits = plan["edits"][list(FOLLOWS).index(state)]
                yield from inserted(edits[:-1])
                role = row["role"]
                if edits[-1] == KEEP:
                    state = role[0]
                elif edits[-1] == REROLE:
                    state = _spoken(state)
                    role = ROLES[state]
                yield {"conv": current, "edit": edits[-1], "role": role, "text": row["text"], "fault": plan["fault"], "source": row}
    yield from inserted(ENDS[state])


def _ordered(rows: DataFrame, conversations: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """What ``_steps`` reads: per conversation a mark (kind 0), then for every row its plan (1) and the row (2)."""
    filled = lambda name: F.coalesce(F.col(f"`{name}`"), F.lit(" "))
    rows = rows.select(
        F.col(f"`{conv}`").alias("conv"), F.col(f"`{turn}`").cast("long").alias("turn"), filled(role).alias("role"), filled(text).alias("text")
    )
    # Long texts are no good as range bounds; equal beginnings stay together and are sorted there.
    ranged = rows.repartitionByRange("conv", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions("conv", "turn", "role", "text")
    rows = stored(ranged.withColumn("pos", F.monotonically_increasing_id()), "turns")

    said = F.rtrim("text", F.lit(_SPACE))
    content = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    first = rows.groupBy("conv", content.alias("content")).agg(F.min("pos").alias("pos")).select("conv", "pos", F.lit(0).alias("kind"))
    read = rows.select(
        "conv", "pos", F.lit(1).alias("kind"), F.left("role", F.lit(1)).alias("initial"),
        F.when(said == "", BLANK).alias("fault"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("open"),
    )
    backwards = read.unionByName(first, allowMissingColumns=True).repartition("conv").sortWithinPartitions("conv", F.desc("pos"), "kind")
    kind = rows.schema["conv"].dataType.simpleString()
    plans = backwards.mapInArrow(_plans, f"conv {kind}, pos long, fault string, edits array<string>").withColumn("kind", F.lit(1))
    marks = conversations.select(F.col(f"`{conv}`").alias("conv")).distinct().select("conv", F.lit(-1).cast("long").alias("pos"), F.lit(0).alias("kind"))
    everything = plans.unionByName(rows.withColumn("kind", F.lit(2)), allowMissingColumns=True).unionByName(marks, allowMissingColumns=True)
    return everything.repartition("conv").sortWithinPartitions("conv", "pos", "kind")


def repaired(rows: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations row by row: ``conv``, place (from 0), ``role``, ``text`` and the edit behind it.

    Rows are taken by turn, NULL first, then by role and text.  Those without text or said before are deleted.
    Rows that break off stay as they are, unless deleting them is cheaper.  A NULL role or text is one blank.
    """

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, out = 0, []
        for step in _steps(batches):
            if step["edit"] is None:
                place = 0
            elif step["edit"] != DELETE:
                out.append({"conv": step["conv"], "place": place, "role": step["role"], "text": step["text"], "edit": step["edit"]})
                place += 1
            if len(out) == 1000:
                yield from pa.Table.from_pylist(out, kinds).to_batches()
                out = []
        if out:
            yield from pa.Table.from_pylist(out, kinds).to_batches()

    kind = rows.schema[conv].dataType
    kinds = _arrow_schema(kind, place=pa.int64(), role=pa.string(), text=pa.string(), edit=pa.string())
    result = _ordered(rows, rows, conv, turn, role, text).mapInArrow(
        rows_of, f"conv {kind.simpleString()}, place long, role string, text string, edit string"
    )
    return result.toDF(conv, "place", role, text, "edit")


def _arrow_schema(conv, **others: pa.DataType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.schema([("conv", to_arrow_type(conv)), *others.items()])


class _Summary:
    """Figures of one conversation, gathered edit by edit."""

    def __init__(self, conv: object):
        self.conv = conv
        self.counts = dict.fromkeys((BLANK, REPEATED, CUT_OFF, "illegal", "cost"), 0)
        self.audit: list[str] = []
        self.hash = hashlib.sha256()
        self.lines = self.turns = 0
        self.first = self.last = self.before = None

    def add(self, step: dict) -> None:
        edit, source = step["edit"], step["source"]
        self.audit.append(edit)
        self.counts["cost"] += COST[edit] + UNFINISHED * (edit != DELETE and step["fault"] == CUT_OFF)
        if edit != DELETE:
            self.hash.update(f"{chr(10) * (self.lines > 0)}{step['role']}:{step['text']}".encode())
            self.lines += 1
        if source is not None:
            if step["fault"]:
                self.counts[step["fault"]] += 1
            initial = source["role"][:1]
            self.counts["illegal"] += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if source["turn"] is not None and source["turn"] != self.last:
                self.first = source["turn"] if self.first is None else self.first
                self.last = source["turn"]
                self.turns += 1

    def row(self) -> dict:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return {"conv": self.conv, "gaps": gaps, **self.counts, "audit": "".join(self.audit), "repaired_sha256": self.hash.hexdigest()}


def repair_report(
    rows: DataFrame, conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each id in ``conversations``, with the faults of its ``rows`` and how they are repaired.

    gaps: turn numbers missing between the first and the last; blank, duplicate, truncated: rows by their first fault;
    illegal: neighbours whose roles cannot follow each other; cost and audit: the edits' cost and initials;
    repaired_sha256: hash of the repaired ``role:text`` lines.  A conversation without rows has zeros, an empty audit
    and the hash of nothing.  Rows are read as in ``repaired``.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, out = None, []
        for step in _steps(batches):
            if step["edit"] is not None:
                summary.add(step)
                continue
            if summary is not None:
                out.append(summary.row())
            summary = _Summary(step["conv"])
            if len(out) == 1000:
                yield from pa.Table.from_pylist(out, kinds).to_batches()
                out = []
        if summary is not None:
            yield from pa.Table.from_pylist([*out, summary.row()], kinds).to_batches()

    kind = rows.schema[conv].dataType
    numbers = ("gaps", BLANK, REPEATED, CUT_OFF, "illegal", "cost")
    kinds = _arrow_schema(kind, **dict.fromkeys(numbers, pa.int64()), audit=pa.string(), repaired_sha256=pa.string())
    schema = ", ".join([f"conv {kind.simpleString()}", *[f"{n} long" for n in numbers], "audit string", "repaired_sha256 string"])
    return _ordered(rows, conversations, conv, turn, role, text).mapInArrow(report, schema).withColumnRenamed("conv", conv)
