"""Connected components of a graph by the lowest label, with stored rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.session import stored


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component`` for each of the distinct ``node`` values; the component is its lowest node.

    ``links`` has the columns ``a`` and ``b``, in any direction.  Each round takes the
    lowest label among the neighbours and then that label's own label, so long chains
    need few rounds.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(nodes.select("node", F.col("node").alias("component")))
    while True:
        offers = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                  .agg(F.min("component").alias("offer")))
        lower = labels.join(offers, "node", "left").select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        new = stored(lower.join(further, "label").select("node", "before", F.least("label", "further").alias("component")))
        labels = new.select("node", "component")
        if new.where(F.col("component") != F.col("before")).isEmpty():
            return labels
