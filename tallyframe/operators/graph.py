"""Iterative graph computations over DataFrames: connected components of
a two-mode (node, link) graph and a damped random walk (PageRank).

Each round is a join and an aggregate; the running labels or ranks are
written out with ``checkpoint()`` (to the session's shared checkpoint
folder) every round, so the plan never grows with the number of rounds and
a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import with_one_row
from tallyframe.session import shared_root


def connected_components(nodes: DataFrame, links: DataFrame, node: str, via: str) -> DataFrame:
    """Label every node with the smallest node id of its connected group.

    ``links`` holds distinct (node, via) pairs: two nodes are connected when
    they share a ``via`` value.  Each round passes the smallest label of
    every ``via`` group to its nodes, then lets every label jump to its own
    label's label (pointer jumping), which shortens label chains
    geometrically; it stops when no label changes.  Returns (node,
    component)."""
    spark = nodes.sparkSession
    shared_root(spark)
    links = links.select(node, via).checkpoint()
    labels = nodes.select(node, F.col(node).alias("component")).checkpoint()
    while True:
        via_min = (links.join(labels, node)
                   .groupBy(via).agg(F.min("component").alias("_m")))
        node_min = (links.join(via_min, via)
                    .groupBy(node).agg(F.min("_m").alias("_m")))
        spread = (labels.join(node_min, node, "left")
                  .select(node, F.least("component", F.coalesce("_m", "component")).alias("component")))
        hop = spread.select(F.col(node).alias("component"), F.col("component").alias("_jump"))
        updated = (spread.join(hop, "component", "left")
                   .select(node, F.least("component", F.coalesce("_jump", "component")).alias("component"))
                   .checkpoint())
        changed = (updated.alias("u").join(labels.alias("l"), node)
                   .where(F.col("u.component") != F.col("l.component")).limit(1).count())
        labels = updated
        if changed == 0:
            return labels


def pagerank(edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85,
             tolerance: float = 1e-12, max_rounds: int = 1000) -> DataFrame:
    """Stationary vector of a damped random walk over a weighted directed
    graph.  Nodes are every ``src`` or ``dst`` value.  A node without
    outgoing weight spreads its rank evenly over all nodes.  Stops when the
    summed absolute change is below ``tolerance``, and raises an error if
    ``max_rounds`` do not get there.  Returns (node, rank)."""
    spark = edges.sparkSession
    shared_root(spark)
    nodes = (edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node")))
             .distinct().checkpoint())
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_weight = edges.groupBy(F.col(src).alias("node")).agg(F.sum(weight).alias("_out"))
    shares = (edges.groupBy(src, dst).agg(F.sum(weight).alias("_w"))
              .join(out_weight.withColumnRenamed("node", src), src)
              .select(F.col(src).alias("_from"), F.col(dst).alias("_to"),
                      (F.col("_w") / F.col("_out")).alias("_p"))
              .checkpoint())
    has_out = out_weight.select("node", F.lit(True).alias("_has_out"))
    ranks = nodes.select("node", F.lit(1.0 / n_nodes).alias("rank")).checkpoint()
    teleport = (1.0 - damping) / n_nodes
    for _ in range(max_rounds):
        # One row: the rank held by nodes without outgoing weight.
        dangling = (ranks.join(has_out, "node", "left").where(F.col("_has_out").isNull())
                    .agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_d")))
        flow = (shares.join(ranks.withColumnRenamed("node", "_from"), "_from")
                .groupBy(F.col("_to").alias("node")).agg(F.sum(F.col("rank") * F.col("_p")).alias("_in")))
        updated = (with_one_row(nodes.join(flow, "node", "left"), dangling)
                   .select("node", (F.lit(teleport) + F.lit(damping) * (
                       F.coalesce("_in", F.lit(0.0)) + F.col("_d") / F.lit(n_nodes))).alias("rank"))
                   .checkpoint())
        change = (updated.alias("u").join(ranks.alias("r"), "node")
                  .agg(F.sum(F.abs(F.col("u.rank") - F.col("r.rank")))).first()[0])
        ranks = updated
        if change is not None and change < tolerance:
            return ranks
    raise RuntimeError(f"the ranks still change after {max_rounds} rounds; raise max_rounds or tolerance")
