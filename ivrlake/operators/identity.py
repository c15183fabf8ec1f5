"""Customer identity groups: connected components of identifiers seen together.

Identifiers (document number, contact phone, billing account) that appear on
one step are linked; a group is a connected component of that graph. The
components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a grouped minimum and a join, the number of rounds grows with
the logarithm of the component size rather than with its diameter, and each
round's edges are checkpointed to keep the lineage short. Nodes are the text
``kind:value``, so a group's key is its smallest node by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivrlake.functions.columns import UNKNOWN
from ivrlake.session import checkpoint_dir, checkpointed

ID_KINDS = (("document", "document_identification"), ("phone", "customer_phone"), ("account", "billing_account_id"))


def _node(kind: str, column: str):
    c = F.col(column)
    return F.when(c.isNotNull() & (c != UNKNOWN), F.concat(F.lit(f"{kind}:"), c))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbourhood member; links may repeat."""
    adj = _both_ways(edges)
    m = adj.groupBy("u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("u", "_m"))
    return adj.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("_m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Edges have their larger endpoint first."""
    m = edges.groupBy("u").agg(F.min("v").alias("_m"))
    linked = edges.join(m, "u").select(F.col("v").alias("u"), F.col("_m").alias("v")).where(F.col("u") != F.col("v"))
    return linked.unionByName(m.select("u", F.col("_m").alias("v"))).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, larger endpoint first."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge links a member to its component's smallest node.

    With edges stored larger endpoint first, that holds exactly when no node is
    both a member (``u``) and a centre (``v``) and every member has one centre;
    then each component is a star around its minimum and the rounds are done.
    """
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("member")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("member"))
    )
    roles = ends.groupBy("node").agg(F.sum("member").alias("centres"), F.min("member").alias("least"))
    return roles.where("centres > 1 OR (centres = 1 AND least = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of the undirected edges (``u``, ``v``) with ``component``, its smallest reachable node.

    Nodes without an edge to another node are absent. The edges are checkpointed in
    the session's checkpoint folder.
    """
    checkpoint_dir(edges.sparkSession)
    edges = checkpointed(_canonical(edges.where(F.col("u") != F.col("v"))))
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    # Every edge now is (member, smallest member of its component).
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def customer_identity_groups(steps: DataFrame) -> DataFrame:
    """One row per identifier: its kind, value, group key and group size."""
    nodes_per_row = steps.select(*[_node(k, c).alias(k) for k, c in ID_KINDS])
    names = [k for k, _ in ID_KINDS]
    pairs = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            pairs.append(
                nodes_per_row.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                .select(F.col(a).alias("u"), F.col(b).alias("v"))
            )
    parent = connected_components(pairs[0].unionByName(pairs[1]).unionByName(pairs[2]))
    nodes = (
        nodes_per_row.select(F.explode(F.array(*names)).alias("node")).where(F.col("node").isNotNull()).distinct()
    )
    labelled = nodes.join(parent, "node", "left").select("node", F.coalesce("component", "node").alias("group_key"))
    sizes = labelled.groupBy("group_key").agg(F.count("*").alias("group_size"))
    result = labelled.join(sizes, "group_key")
    kind_value = F.split(F.col("node"), ":", 2)
    return result.select(
        kind_value[0].alias("id_kind"), kind_value[1].alias("id_value"), "group_key",
        F.col("group_size").cast("long").alias("group_size"),
    )
