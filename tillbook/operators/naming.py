"""Entity resolution for product names: spelling variants, typos and renames made by buyers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import fold_name
from tillbook.operators.cleaning import add_pushdown_barrier
from tillbook.operators.joins import lookup_join, spread
from tillbook.operators.links import (
    find_terminal_nodes,
    replace_with_terminal_node,
    with_connected_component,
)
from tillbook.operators.ordered import by_name, with_rank
from tillbook.operators.totals import aggregate_totals
from tillbook.storage.scratch import materialize

# Matches zero or one character. Normalized names are ASCII, so they never contain it.
_WILDCARD = "·"
_BLOCK_LENGTH = 64


def find_spelling_variants(ledger: DataFrame) -> DataFrame:
    """Return each spelling in a raw ledger with its normalized product and that product's number of spellings."""
    raw_counts = ledger.groupBy(F.col("product").alias("raw_product")).agg(
        F.count("*").alias("line_count")
    )
    variants = materialize(
        raw_counts.select(
            "raw_product",
            fold_name(F.col("raw_product")).alias("product"),
            "line_count",
        )
    )
    variant_counts = materialize(
        variants.groupBy("product")
        .agg(F.count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    joined = lookup_join(variants, variant_counts, ["product"], "left")
    return joined.select(
        *variants.columns, F.coalesce("spellings", F.lit(1)).alias("spellings")
    )


def cluster_product_spellings(sales: DataFrame, min_length: int = 6) -> DataFrame:
    """Cluster product names that are transitively connected by an edit distance of one.

    Names shorter than ``min_length`` are prone to false matches and remain singletons. A cluster's
    ``canonical`` name is the one with the most lines.
    """
    products = (
        aggregate_totals(sales, "product")
        .filter(F.col("product").isNotNull())
        .select("product", "line_count", "units")
    )
    # Assign node IDs by descending line count, so a component's smallest node is its canonical name.
    nodes = with_rank(products, F.desc("line_count"), by_name(), name="node")
    clustered = with_connected_component(
        nodes, _build_single_edit_edges(nodes.filter(F.length("product") >= min_length))
    )
    clusters = clustered.groupBy("component").agg(
        F.min_by("product", "node").alias("canonical"),
        F.count("*").alias("cluster_size"),
        F.sum("units").alias("cluster_units"),
    )
    return lookup_join(clustered, materialize(clusters), ["component"]).select(
        "product", "canonical", "cluster_size", "line_count", "cluster_units"
    )


def _build_single_edit_edges(nodes: DataFrame) -> DataFrame:
    """Build edges that connect all names at Levenshtein distance one, without pairwise comparison.

    Each name generates patterns by substituting or inserting a wildcard at every position. Two names
    are one edit apart if and only if they share a pattern, and the size of the ASCII alphabet bounds
    the names per pattern. Each name is linked to the smallest node sharing the pattern. Long names
    are processed block by block with the remainder hashed, which bounds the pattern length.
    """
    name, start = F.col("product"), F.col("start")
    blocks = (
        spread(nodes, "node")
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.length(name), F.lit(_BLOCK_LENGTH))),
        )
        .withColumn("blanked", F.explode(F.lit([0, 1])))
    )
    # The block is one character shorter when the wildcard is inserted rather than substituted.
    block_length = _BLOCK_LENGTH - 1 + F.col("blanked")
    remainder = F.concat(F.left(name, start), F.substr(name, start + block_length + 1))
    blocks = blocks.select(
        "node",
        "start",
        "blanked",
        F.substr(name, start + 1, block_length).alias("block"),
        F.when(remainder != "", F.unhex(F.sha2(remainder, 256))).alias("outside"),
    )

    last_position = F.length("block") + 1 - F.col("blanked")
    patterns = (
        blocks.filter(last_position > 0)
        .withColumn("place", F.explode(F.sequence(F.lit(1), last_position)))
        .withColumn("pattern", F.overlay("block", F.lit(_WILDCARD), "place", "blanked"))
    )
    return patterns.select(
        "node", F.min("node").over(Window.partitionBy("pattern", "start", "outside"))
    )


def resolve_product_renames(sales: DataFrame, renames: DataFrame) -> DataFrame:
    """Report each product's sales under the final name in its rename chain.

    Only the latest rename of each name applies. A chain that enters a cycle resolves to the cycle's
    smallest name, so all its members are reported together.
    """
    normalized = renames.withColumns(
        {"node": fold_name(F.col("old_name")), "target": fold_name(F.col("new_name"))}
    )
    latest_renames = (
        add_pushdown_barrier(normalized, "node", "target")
        .filter((F.col("node") != "") & (F.col("target") != ""))
        .groupBy("node")
        .agg(F.max_by("target", F.struct("decided_on", "rename_id")).alias("target"))
    )
    products = aggregate_totals(sales, "product").filter(F.col("product").isNotNull())
    products = products.select(
        "product",
        F.col("product").alias("final_product"),
        F.col("sales").alias("net_sales"),
    )
    resolved = materialize(
        replace_with_terminal_node(
            products, "final_product", find_terminal_nodes(latest_renames)
        )
    )
    final_totals = resolved.groupBy("final_product").agg(
        F.sum("net_sales").alias("final_sales")
    )
    return lookup_join(resolved, materialize(final_totals), ["final_product"]).select(
        *resolved.columns, "final_sales"
    )
