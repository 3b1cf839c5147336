"""Roster identity checks: missing keys, shared phones, and agents linked by shared identifiers.

The bureau check is keyed on the mobile number and the loan checks on the
customer number, so agents sharing either can inherit each other's records.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlend.sources.workspace import cut_lineage


def _shared_count(agents: DataFrame, key: str) -> DataFrame:
    """Agents whose non-NULL ``key`` is held by more than one agent (every such agent counted)."""
    groups = agents.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("agents"))


def roster_quality_report(agents: DataFrame, as_of: date, min_user_key: int = 3036) -> DataFrame:
    """One row per data problem with the number of roster rows it affects."""
    simple_checks = {
        "null_urn": F.col("urn").isNull(),
        "null_mobile": F.col("mobile_number").isNull(),
        "null_approved_on": F.col("approved_on").isNull(),
        "approved_after_as_of": F.to_date("approved_on") > F.lit(as_of),
        "below_key_floor": F.col("user_key") < F.lit(min_user_key),
    }
    simple = agents.agg(*[F.count(F.when(c, F.lit(1))).alias(k) for k, c in simple_checks.items()]).select(
        F.inline(
            F.array(
                *[F.struct(F.lit(k).alias("check"), F.col(k).cast("bigint").alias("agents")) for k in simple_checks]
            )
        )
    )
    shared = [
        _shared_count(agents, key).select(F.lit(name).alias("check"), F.col("agents").cast("bigint"))
        for name, key in (("shared_mobile", "mobile_number"), ("shared_urn", "urn"))
    ]
    return simple.unionByName(shared[0]).unionByName(shared[1])


def shared_mobile_agents(agents: DataFrame) -> DataFrame:
    """Agents whose mobile number is held by at least two agents, with the group size."""
    groups = (
        agents.where(F.col("mobile_number").isNotNull())
        .groupBy("mobile_number")
        .agg(F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return agents.join(groups, "mobile_number").select("user_key", "mobile_number", "urn", "group_size")


def identity_links(agents: DataFrame) -> DataFrame:
    """(user_key, token) pairs for identifiers held by two or more agents.

    Agents and identifiers form a bipartite graph; a shared identifier links its
    holders without listing every pair of them.
    """
    token = F.explode(
        F.array(
            F.when(F.col("mobile_number").isNotNull(), F.concat(F.lit("m:"), F.col("mobile_number"))),
            F.when(F.col("urn").isNotNull(), F.concat(F.lit("u:"), F.col("urn"))),
        )
    )
    tokens = agents.select("user_key", token.alias("token")).where(F.col("token").isNotNull()).distinct()
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("token")
    return tokens.join(shared, "token")


def identity_clusters(agents: DataFrame, scratch: str) -> DataFrame:
    """Connected components of agents linked by a shared mobile or customer number.

    Min-label propagation over the agent–identifier graph: every identifier
    takes the smallest label among its holders, every agent the smallest label
    among its identifiers, and then the label of its label (pointer jumping,
    which halves long chains each round), until no label changes.  Each round is
    grouped minimums and two joins on one-row-per-key sides (partial
    aggregation absorbs an identifier shared by very many agents) and its
    result is materialised, so the plan does not grow with the number of
    rounds.  Returns agents in components of two or more with ``cluster_id``
    (smallest user_key of the component) and ``cluster_size``.
    """
    links = cut_lineage(identity_links(agents), scratch)
    labels = cut_lineage(
        links.join(links.groupBy("token").agg(F.min("user_key").alias("t")), "token")
        .groupBy("user_key")
        .agg(F.min("t").alias("label")),
        scratch,
    )
    while True:  # labels only ever fall, so this ends
        token_label = links.join(labels, "user_key").groupBy("token").agg(F.min("label").alias("t"))
        spread = links.join(token_label, "token").groupBy("user_key").agg(F.min("t").alias("label"))
        parent = spread.select(F.col("user_key").alias("label"), F.col("label").alias("parent_label"))
        jumped = spread.join(parent, "label", "left").select(
            "user_key", F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label")
        )
        new = cut_lineage(jumped, scratch)
        changed = new.join(labels.withColumnRenamed("label", "old"), "user_key").where(
            F.col("label") != F.col("old")
        )
        labels = new
        if changed.limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("user_key", F.col("label").alias("cluster_id"), "cluster_size")
