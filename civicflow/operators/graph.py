"""Connected components of the agency co-involvement graph.

Agencies are nodes; two agencies are linked when one incident lists both.
Components are found with min-label propagation plus pointer jumping on
DataFrames: every round is one join and one aggregate, the lineage is cut
with reliable checkpoints, and the loop ends when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import shared_dir


def star_edges(bridge: DataFrame) -> DataFrame:
    """Undirected edges linking each agency of an incident to the smallest
    agency id of that incident.  This keeps components intact with k - 1
    edges per incident instead of all k * (k - 1) / 2 pairs."""
    roots = bridge.groupBy("incident_id").agg(F.min("agency_id").alias("root"))
    e = (
        bridge.join(roots, "incident_id")
        .filter(F.col("agency_id") != F.col("root"))
        .select(F.col("agency_id").alias("src"), F.col("root").alias("dst"))
        .distinct()
    )
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, label`` with label the smallest node id of the id's component.

    ``nodes`` has column ``id``; ``edges`` has ``src, dst`` (both
    directions).  Each round takes the minimum label over a node and its
    neighbours, then jumps each label to its own label's label.  Labels
    only decrease, so an unchanged label sum means a fixed point, which a
    graph of any diameter reaches.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    edges = edges.checkpoint()
    labels = nodes.select("id", F.col("id").alias("label")).distinct().checkpoint()
    label_sum = F.sum(F.col("label").cast("decimal(38,0)"))
    total = labels.agg(label_sum).first()[0]
    while True:
        via = edges.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label"
        )
        m = labels.unionByName(via).groupBy("id").agg(F.min("label").alias("label"))
        hop = m.select(F.col("id").alias("label"), F.col("label").alias("label2"))
        jumped = m.join(hop, "label", "left").select(
            "id", F.least("label", F.coalesce("label2", "label")).alias("label")
        )
        labels = jumped.checkpoint()
        new_total = labels.agg(label_sum).first()[0]
        if new_total == total:
            return labels
        total = new_total


def agency_clusters(agencies: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per agency: the smallest agency id of its component and the
    component's size; agencies with no shared incident are alone."""
    nodes = agencies.select(F.col("id"))
    labels = connected_components(nodes, star_edges(bridge))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("agency_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )
