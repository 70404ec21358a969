"""Graph traversal to arbitrary depth in O(log depth) iterations.

Each iteration is materialized to shared storage, so losing an executor costs at most one iteration.
Nodes with a very high in-degree are salted so that they are never joined in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.storage.scratch import materialize_to_parquet

_JUMPS_PER_PASS = 4


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow ``edges`` (``node``, ``target``; one per node) and return each ``node`` with its terminal node, ``end``.

    The terminal node is the first one with no outgoing edge or, if the path enters a cycle, the
    cycle's smallest node. Uses pointer jumping: each node tracks a distant ``target`` and the minimum
    node on the way (``least``), and each iteration multiplies the distance. Once two consecutive path
    segments have the same minimum for every start node, so do all later segments, and those contain
    only the path's last node or cycle.
    """
    paths = materialize_to_parquet(
        edges.select("node", "target", F.col("node").alias("least"))
    )
    while True:
        next_hops = paths.select("node", "target", "least").toDF(
            "target", "next_target", "next_least"
        )
        extended_paths = paths.withColumn("end", F.col("least"))
        for _ in range(_JUMPS_PER_PASS):
            segment_min = F.coalesce("next_least", "target")
            extended_paths = lookup_join(
                extended_paths, next_hops, ["target"], "left"
            ).select(
                "node",
                F.coalesce("next_target", "target").alias("target"),
                F.least("least", segment_min).alias("least"),
                (segment_min == F.col("end")).alias("settled"),
                segment_min.alias("end"),
            )
        paths = materialize_to_parquet(extended_paths)
        if paths.filter(~F.col("settled")).isEmpty():
            return paths.select("node", "end")


def replace_with_terminal_node(
    df: DataFrame, column: str, terminal_nodes: DataFrame
) -> DataFrame:
    """Map ``column`` through the materialized ``terminal_nodes`` (``node``, ``end``), keeping unmatched values."""
    joined = lookup_join(df, terminal_nodes.toDF(column, "_end"), [column], "left")
    return joined.withColumn(column, F.coalesce("_end", column)).select(df.columns)


def with_connected_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``: the smallest node connected to each ``node`` by the two-column ``edges``.

    Each iteration contracts every node into its smallest neighbour, if that is smaller, and remaps
    the edges to the contracted nodes. A component's node count at least halves every two iterations.
    """
    nodes = nodes.withColumn("component", F.col("node"))
    edges = edges.toDF("node", "target")
    while True:
        oriented = edges.select(
            F.greatest("node", "target").alias("node"),
            F.least("node", "target").alias("target"),
        )
        edges = materialize_to_parquet(
            oriented.filter(F.col("node") != F.col("target")).distinct()
        )
        if edges.isEmpty():
            return nodes
        roots = _find_roots(edges.groupBy("node").agg(F.min("target").alias("end")))
        nodes = replace_with_terminal_node(nodes, "component", roots)
        edges = replace_with_terminal_node(
            replace_with_terminal_node(edges, "node", roots), "target", roots
        )


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the distinct (``node``, ``ancestor``) pairs of ``edges`` (``node``, ``parent``), including self-pairs.

    Traversal stops at a null or unknown parent, or at a node that has already been visited.
    """
    nodes = edges.select(F.col("node").alias("ancestor"))
    self_paths = edges.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("distance")
    )
    parent_paths = edges.select(
        "node", F.col("parent").alias("ancestor"), F.lit(1).alias("distance")
    )
    paths = self_paths.unionByName(parent_paths.join(nodes, "ancestor", "left_semi"))
    max_distance = 1
    while True:
        frontier = paths.filter(F.col("distance") == max_distance).select(
            "node", F.col("ancestor").alias("via")
        )
        extended_paths = frontier.join(
            paths.withColumnRenamed("node", "via"), "via"
        ).select(
            "node", "ancestor", (F.col("distance") + max_distance).alias("distance")
        )
        shortest_paths = (
            paths.unionByName(extended_paths)
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        paths = materialize_to_parquet(shortest_paths)
        max_distance *= 2
        if paths.filter(F.col("distance") == max_distance).isEmpty():
            return paths.select("node", "ancestor")


def _find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root by pointer doubling. A simpler `find_terminal_nodes` for acyclic graphs."""
    roots = materialize_to_parquet(parents)
    while True:
        next_roots = materialize_to_parquet(
            replace_with_terminal_node(
                roots.withColumn("before", F.col("end")), "end", roots
            )
        )
        if next_roots.filter(F.col("end") != F.col("before")).isEmpty():
            return roots
        roots = next_roots.drop("before")
