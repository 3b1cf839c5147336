"""Find secrets in text and tell live-looking ones from copied examples by who holds them.

Candidates are matches of credential patterns.  Their values are hashed and counted over the whole
corpus by distinct repository and distinct owner.  A value that many owners hold, or that one owner holds in
very many repositories and a good part of its own, is an example from documentation or a shared template; others
look live.

Matches of the base kinds (assign, access, hex) are always reported.  Those of provider formats
are reported when they look live.  A NULL text counts as empty; NULL owners count as one owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlend.llm.spans import listing, with_spans
from agentlend.llm.storage import stored

_VALUE = "[A-Za-z0-9+/_.=-]+"
BASE = {
    "assign": (rf"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?{_VALUE}", None),
    "access": (r"AKIA[A-Z0-9]{14,}", None),
    "hex": (r"[0-9a-f]{16,}", None),
}
#: Formats of well-known providers: code hosts, chat and payment services, maps keys, signed web tokens, private keys.
PROVIDERS = {
    "provider": (
        r"\b(?:gh[pousr]_[A-Za-z0-9]{20,}+|xox[abprs]-[A-Za-z0-9-]{10,}+|[sr]k_live_[A-Za-z0-9]{16,}+|AIza[A-Za-z0-9_-]{30,}+)",
        None,
    ),
    "jwt": (r"\beyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+", "eyj"),
    "key": (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++", "private key"),
}
KINDS = (*BASE, *PROVIDERS)
#: A value held by at least so many owners is an example.
EXAMPLE_OWNERS = 3
#: So is one that a single owner holds in at least so many repositories, far more than a team shares a credential
#: between, if these are at least this share of all it has.
EXAMPLE_REPOSITORIES = 100
EXAMPLE_SHARE = 0.05


def _secret(kind: str, value: Column) -> Column:
    """The secret itself: of an assignment, what follows the sign and an opening quote."""
    return F.regexp_extract(value, rf"[:=]\x20*[\"']?({_VALUE})$", 1) if kind == "assign" else value


def candidates(docs: DataFrame, doc_id: str, repository: str, owner: str, text: str) -> DataFrame:
    df = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        F.col(f"`{repository}`").cast("string").alias("repository"),
        F.col(f"`{owner}`").cast("string").alias("owner"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("t"),
        F.monotonically_increasing_id().alias("row"),
    )
    df = with_spans(df, "t", BASE | PROVIDERS)

    def described(kind: str) -> Column:
        spans = F.transform(
            kind,
            lambda s: F.struct(
                s["start"].alias("start"),
                F.lit(KINDS.index(kind)).alias("order"),
                F.lit(kind).alias("kind"),
                s["end"].alias("end"),
                F.xxhash64(_secret(kind, s["value"])).alias("secret"),
                F.length(_secret(kind, s["value"])).alias("size"),
            ),
        )
        return F.filter(spans, lambda s: s["size"] >= 12) if kind == "assign" else spans

    return df.select("row", "doc_id", "repository", "owner", F.sort_array(F.concat(*[described(k) for k in KINDS])).alias("spans"))


def ownership(found: DataFrame, example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """Distinct repositories and owners of each secret hash; copies are merged before they are counted.

    ``share``: of its owner's repositories, the greatest part that a value in ``example_repositories`` or more holds.
    """
    held = found.select(F.explode("spans.secret").alias("secret"), "repository", "owner").distinct()
    by_owner = held.groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    spread = by_owner.groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    owned = found.select("owner", "repository").distinct().groupBy(F.col("owner").alias("of")).agg(F.count(F.lit(1)).alias("owned"))
    wide = by_owner.where(F.col("repositories") >= example_repositories).join(owned, F.col("owner").eqNullSafe(F.col("of")))
    shares = wide.groupBy("secret").agg(F.max(F.col("repositories") / F.col("owned")).alias("share"))
    return spread.join(shares, "secret", "left")


def secret_report(
    docs: DataFrame, doc_id: str = "doc_id", repository: str = "doc_id", owner: str = "source", text: str = "text",
    example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES, example_share: float = EXAMPLE_SHARE,
) -> DataFrame:
    """Positions of secrets in every document, with how many look live and how many are examples."""
    found = stored(candidates(docs, doc_id, repository, owner, text), "secret-candidates")
    spread = ownership(found, example_repositories)
    judged = (
        found.select("row", F.explode("spans").alias("s"))
        .join(spread.withColumnRenamed("secret", "of"), F.col("s.secret") == F.col("of"))
        .withColumn("example", (F.col("owners") >= example_owners) | F.coalesce(F.col("share") >= example_share, F.lit(False)))
        .where((F.col("s.order") < len(BASE)) | ~F.col("example"))
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list("s")).alias("spans"),
            F.count(F.when(~F.col("example"), 1)).alias("n_live"),
            F.count(F.when(F.col("example"), 1)).alias("n_example"),
            F.max("owners").alias("most_owners"),
            F.max("repositories").alias("most_repositories"),
        )
    )
    df = found.select("row", "doc_id").join(judged, "row", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    )
    zero = F.lit(0).cast("long")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return df.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(listing(F.filter("spans", lambda s: s["order"] < len(BASE))), 256).alias("base_sha256"),
        listing("spans").alias("spans"),
        *[F.coalesce(c, zero).alias(c) for c in ("n_live", "n_example", "most_owners", "most_repositories")],
    )
