"""Connected components of an undirected graph held as DataFrames.

Every node starts labelled with itself. In each round a link whose ends differ offers the lower
label to both ends and to the node that the higher label names, so whole trees join at once; then
every node takes the label of its label. The number of rounds grows with the logarithm of a
component's longest path. The loop ends when no link joins different labels: labels are ids of
the same component and never rise, so they are then the component's least id.

Each round's labels are checkpointed to the session's checkpoint folder, which cuts the lineage
and lets the job go on from the last round when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.sources.storage import checkpointed


def _follow(labels: DataFrame) -> DataFrame:
    """Each node with the label of its label."""
    upper = labels.select(F.col("id").alias("label"), F.col("label").alias("upper"))
    return labels.join(upper, "label").select("id", F.col("upper").alias("label"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its component.

    ``nodes``: column ``id``; ``edges``: columns ``src``, ``dst``, both among the nodes (either
    direction suffices). Returns ``id``, ``component``.
    """
    links = checkpointed(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    labels = checkpointed(nodes.select("id").distinct().withColumn("label", F.col("id")))
    while True:
        at_src = labels.select(F.col("id").alias("src"), F.col("label").alias("a"))
        at_dst = labels.select(F.col("id").alias("dst"), F.col("label").alias("b"))
        open_links = links.join(at_src, "src").join(at_dst, "dst").where(F.col("a") != F.col("b"))
        takers = F.explode(F.array("src", "dst", F.greatest("a", "b")))
        offers = open_links.select(takers.alias("id"), F.least("a", "b").alias("label"))
        offers = checkpointed(offers.groupBy("id").agg(F.min("label").alias("offer")))
        if offers.isEmpty():
            return labels.select("id", F.col("label").alias("component"))
        lowered = labels.join(offers, "id", "left").select("id", F.least("label", "offer").alias("label"))
        labels = checkpointed(_follow(_follow(checkpointed(lowered))))
