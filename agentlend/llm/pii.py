"""Find personal data by weak supervision, with Spark SQL functions only.

Candidate spans come from regular expressions.  Four labelers vote on each candidate: its shape,
a gazetteer, the words before it, and what touches it.  Expectation-maximisation over the counts
of vote patterns estimates how reliable each labeler is; the resulting soft labels train a
logistic classifier over span features, which decides on the candidates that are personal data
only in context.  Spans of the four exact kinds (email, ip, card, phone) are always kept.

A NULL text counts as empty.  Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlend.llm.spans import BLOCK, listing, with_spans
from agentlend.llm.storage import stored

_LOCAL = "A-Za-z0-9._%+-"
#: Kind: (pattern, text without which the pattern cannot match).  Possessive repeats keep long runs linear.
EXACT = {
    "email": (rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", "."),
    "card": (r"[0-9](?:[\x20-]?[0-9]){12,}+", None),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
#: Kinds that are personal data only in context.
CONTEXTUAL = {
    "number": (r"(?<![0-9A-Za-z+.-])[0-9](?:[\x20().-]{0,2}[0-9]){7,18}+(?![0-9A-Za-z])", None),
    "person": (
        r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora)\b\.? \p{Lu}\p{Ll}{1,30}+(?: \p{Lu}\p{Ll}{1,30}+)?+",
        None,
    ),
}
KINDS = (*EXACT, *CONTEXTUAL)

TOP_DOMAINS = "com org net edu gov info biz io de fr es uk eu ch at it nl be us ca au jp in br".split()
GIVEN_NAMES = (
    "James Mary Robert Patricia John Jennifer Michael Linda David Elizabeth William Barbara Richard Susan Joseph Jessica "
    "Thomas Sarah Anna Maria Peter Paul Hans Klaus Julia Laura Marie Pierre Jean Claire Jose Juan Carmen Luis Ana"
).split()
PERSONAL_CUES = "phone|tel|call|mobile|fax|mail|contact|account|iban|card|ssn|passport|customer|patient|name|address|born"
OTHER_CUES = "version|release|isbn|issn|page|figure|table|build|invoice|order|item|model|part no|section|chapter"

#: Code points in a block of text that is cut at once.
TEXT_BLOCK = 4096
LABELERS = ("shape", "gazetteer", "context", "contact")
VOTES = (-1, 0, 1)
FEATURES = ("long", "grouped", "cued", "listed", "glued")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")),
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(s: Column) -> Column:
    """Whether a match of an exact kind holds: address parts, check digit, number of digits."""
    digits = _digits(s["value"])
    parts = F.split(s["value"], r"\.")
    return (
        F.when(s["kind"] == "ip", F.forall(parts, lambda part: part.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$")))
        .when(s["kind"] == "card", F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(F.lit(False)))
        .when(s["kind"] == "phone", F.length(digits).between(9, 15))
        .otherwise(F.lit(True))
    )


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _votes(s: Column) -> Column:
    """What each labeler says of a span: 1 personal, -1 not, 0 nothing."""
    kind, value, before, after, digits = s["kind"], s["value"], F.lower(s["before"]), s["after"], _digits(s["value"])
    dull = digits.rlike(r"^(.)\1*$") | digits.rlike("^(?:0123|1234)")
    shape = (
        F.when(kind == "email", _vote(value.rlike(r"\.[A-Za-z]{2,}$"), value.rlike(r"\.[0-9]+$")))
        .when(kind == "person", _vote(value.rlike(r"\p{Ll} \p{Lu}"), F.lit(False)))
        .when(kind == "number", _vote(value.rlike(r"[0-9][ ().-]+[0-9]") & ~dull, dull))
        .otherwise(_vote(~dull, dull))
    )
    listed = (
        F.when(kind == "email", _vote(value.rlike(rf"(?i)\.(?:{'|'.join(TOP_DOMAINS)})$"), F.lit(True)))
        .when(kind == "person", _vote(value.rlike(rf"\b(?:{'|'.join(GIVEN_NAMES)})\b"), F.lit(True)))
        .when(kind.isin("card", "number"), _vote(digits.rlike("^(?:3[47]|4|5[1-5]|6011|65)"), F.lit(True)))
        .otherwise(_vote(~digits.rlike("^0"), F.lit(False)))
    )
    context = _vote(before.rlike(rf"\b(?:{PERSONAL_CUES})"), before.rlike(rf"\b(?:{OTHER_CUES})"))
    apart = before.rlike(r"(?:^|[\s:(<\"'])$") & after.rlike(r"^(?:$|[\s,;.)>\"'!?])")
    return F.array(shape, listed, context, _vote(apart, before.rlike(r"\w$") | after.rlike(r"^\w")))


def _features(s: Column) -> list[Column]:
    before = F.lower(s["before"])
    return [
        F.length(s["value"]) >= 13,
        s["value"].rlike(r"[ ().-]"),
        before.rlike(rf"\b(?:{PERSONAL_CUES})"),
        before.rlike(rf"\b(?:{OTHER_CUES})"),
        before.rlike(r"[^\s:(<]$") | s["after"].rlike(r"^[^\s,;.)>]"),
    ]


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row's own columns in the struct ``doc``, its text ``t``, and its candidate spans."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    df = with_spans(docs.select(whole, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("t")), "t", EXACT | CONTEXTUAL, around=40)
    return df.select("doc", "t", F.concat(*[_named(kind) for kind in KINDS]).alias("candidates"))


def _named(kind: str) -> Column:
    return F.transform(kind, lambda s: s.withField("kind", F.lit(kind)))


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and the weights of the span classifier."""

    reliability: dict[str, dict[int, float]]
    weights: dict[str, float]

    def probability(self, span: Column) -> Column:
        score = F.lit(self.weights["bias"])
        for kind in CONTEXTUAL:
            score += F.when(span["kind"] == kind, self.weights[kind]).otherwise(0.0)
        for name, feature in zip(FEATURES, _features(span), strict=True):
            score += F.when(feature, self.weights[name]).otherwise(0.0)
        return 1 / (1 + F.exp(-score))


def _reliabilities(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 50):
    """Soft labels of each vote pattern, and the log-odds that each labeler's votes carry."""
    soft = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1)))
    odds = np.zeros((votes.shape[1], len(VOTES)))
    for _ in range(rounds):
        for i in range(votes.shape[1]):
            for j, vote in enumerate(VOTES):
                at = votes[:, i] == vote
                yes = (counts * soft)[at].sum() + 1
                no = (counts * (1 - soft))[at].sum() + 1
                odds[i, j] = math.log(yes / ((counts * soft).sum() + 3)) - math.log(no / ((counts * (1 - soft)).sum() + 3))
        total = np.zeros(len(votes))
        for kind in np.unique(kinds):
            at = kinds == kind
            yes = (counts * soft)[at].sum() + 1
            total[at] = math.log(yes / ((counts * (1 - soft))[at].sum() + 1))
        total += sum(odds[i, votes[:, i] + 1] for i in range(votes.shape[1]))
        soft = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return soft, odds


def _logistic(x: np.ndarray, soft: np.ndarray, counts: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Newton steps for logistic regression on soft labels."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (counts * (soft - p)) - ridge * w
        w += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), gradient)
    return w


def fit(candidates: DataFrame) -> SpanModel:
    """Learn from the candidate spans of all documents.

    Only counts reach the driver: one row per kind, vote pattern and feature pattern, of which there are
    at most 6 * 3**4 * 2**5.
    """
    rows = (
        candidates.select(F.explode("candidates").alias("s"))
        .where(_valid(F.col("s")))
        .select("s.kind", _votes(F.col("s")).alias("votes"), F.array(*_features(F.col("s"))).alias("features"))
        .groupBy("kind", "votes", "features")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("kind", "votes", "features")
        .collect()
    )
    if not rows:
        return SpanModel({}, dict.fromkeys(("bias", *KINDS, *FEATURES), 0.0))
    kinds = np.array([KINDS.index(r.kind) for r in rows])
    counts = np.array([r.n for r in rows], dtype=float)
    soft, odds = _reliabilities(kinds, np.array([r.votes for r in rows]), counts)
    x = np.column_stack([np.ones(len(rows)), np.eye(len(KINDS))[kinds], np.array([r.features for r in rows], dtype=float)])
    # Counts are scaled so that the ridge term matters alike for small and large corpora.
    w = _logistic(x, soft, counts / counts.sum() * 1000)
    reliability = {name: dict(zip(VOTES, map(float, odds[i]), strict=True)) for i, name in enumerate(LABELERS)}
    return SpanModel(reliability, dict(zip(("bias", *KINDS, *FEATURES), map(float, w), strict=True)))


def found(candidates: DataFrame, model: SpanModel, threshold: float = 0.5) -> DataFrame:
    """``candidates`` with the valid spans of the exact kinds in ``exact``, and in ``more`` the spans of
    other kinds that the classifier accepts and that no exact span touches."""
    exact = F.filter("candidates", lambda s: s["kind"].isin(*EXACT) & _valid(s))
    more = F.filter("candidates", lambda s: s["kind"].isin(*CONTEXTUAL) & (model.probability(s) >= threshold))
    touched = lambda s: F.exists("exact", lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))
    return candidates.withColumns({"exact": exact, "more": more}).withColumn("more", F.filter("more", lambda s: ~touched(s)))


def pii_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and positions of the personal data in every document."""
    candidates = stored(
        with_candidates(docs, text).select(F.col(f"doc.`{doc_id}`").alias("doc_id"), "candidates"), "pii-candidates"
    )
    df = found(candidates, fit(candidates))
    count = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")
    return df.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in EXACT],
        F.sha2(listing("exact"), 256).alias("base_sha256"),
        listing(F.concat("exact", "more")).alias("spans"),
    )


def _between(begin: Column, end: Column) -> Column:
    """The text from ``begin`` to ``end`` as parts of its blocks, so that no cut counts from the text's start."""

    def part(block: Column) -> Column:
        skipped = F.greatest(begin - block * TEXT_BLOCK, F.lit(0))
        return F.substring(F.get("blocks", block), skipped + 1, F.least(end - block * TEXT_BLOCK, F.lit(TEXT_BLOCK)) - skipped)

    covered = F.sequence(F.floor(begin / TEXT_BLOCK).cast("int"), F.floor((end - 1) / TEXT_BLOCK).cast("int"))
    return F.when(end > begin, F.transform(covered, part)).otherwise(F.array().cast("array<string>"))


def redact(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The documents with every span of personal data replaced by its kind in angle brackets.

    Where spans overlap, all they cover is removed.  A column named ``length`` gets the new text's length.
    """
    # The text is stored once, in ``doc``: tables that hold it twice take twice the memory to write and read.
    candidates = stored(with_candidates(docs, text).select("doc", "candidates"), "pii-candidates")
    whole = F.coalesce(F.col(f"doc.`{text}`"), F.lit(""))
    spans = F.transform(F.concat("exact", "more"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    df = found(candidates, fit(candidates)).withColumn("sorted", F.sort_array(spans))
    # Up to where the spans before each one reach: the furthest end in its own run of spans and in the runs before.
    df = df.withColumn("ends", F.transform("sorted", lambda s: s["end"]))
    runs = F.sequence(F.lit(0), F.floor((F.size("ends") - 1) / BLOCK).cast("int"))
    df = df.withColumns({
        "reach": F.when(F.size("ends") > 0, F.transform(runs, lambda r: F.array_max(F.slice("ends", r * BLOCK + 1, F.lit(BLOCK))))),
        "blocks": F.when(F.size("ends") > 0, F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0))),
    })

    def placed(span: Column, i: Column) -> Column:
        run = F.floor(i / BLOCK).cast("int")
        own = F.array_max(F.slice("ends", run * BLOCK + 1, i - run * BLOCK))
        return F.struct(span.alias("span"), F.greatest(own, F.array_max(F.slice("reach", F.lit(1), run)), F.lit(0)).alias("at"))

    df = df.withColumn("placed", F.filter(F.transform("sorted", placed), lambda p: p["span"]["start"] >= p["at"]))
    pieces = F.flatten(F.transform("placed", lambda p: F.concat(
        _between(p["at"], p["span"]["start"]), F.array(F.concat(F.lit("<"), F.upper(p["span"]["kind"]), F.lit(">")))
    )))
    clean = F.array_join(F.concat(pieces, _between(F.array_max("reach"), F.length(whole))), "")
    df = df.withColumn("clean", F.when(F.size("ends") > 0, clean).otherwise(F.col(f"doc.`{text}`")))
    new = {text: F.col("clean")}
    if length in docs.columns:
        new[length] = F.when(F.size("ends") == 0, F.col(f"doc.`{length}`")).otherwise(
            F.length("clean").cast(docs.schema[length].dataType)
        )
    return df.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
