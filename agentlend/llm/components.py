"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlend.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b), as (node, label).

    Every round, nodes take the smallest label among their neighbours and then their label's own label,
    which halves long chains.  Neighbours' labels are reduced to a minimum before they are shuffled.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        spread = labels.join(near, F.col("node") == F.col("a")).select("node", "label", F.least("label", "near").alias("new"))
        roots = labels.select(F.col("node").alias("root"), F.col("label").alias("beyond"))
        after = stored(
            spread.join(roots, F.col("new") == F.col("root"), "left").select(
                "node", F.least("new", "beyond").alias("label"), (F.least("new", "beyond") < F.col("label")).alias("moved")
            ),
            "labels",
        )
        labels = after.select("node", "label")
        if after.where("moved").isEmpty():
            return labels
