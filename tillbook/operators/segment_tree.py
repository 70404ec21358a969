"""Reports on a table of user-defined segments, which may be numerous, overlap and form a hierarchy.

Products are never cross-joined with segments. Listed names are joined to the product totals, and an
inverted ("everything except") segment is computed as the grand total minus its excluded products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_divide, total
from tillbook.operators.links import find_ancestors
from tillbook.operators.totals import (
    ADDITIVE_MEASURES,
    normalize_product_names,
    aggregate_totals,
)
from tillbook.storage.scratch import materialize


def custom_segment_comparison(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Compare all segments, including empty ones, with cost and sales summed from line-level amounts."""
    memberships = segments.select("segment_id", F.col("segment_id").alias("member_id"))
    return segments.join(
        _aggregate_member_segments(sales, segments, memberships), "segment_id"
    ).select(
        "segment_id",
        "segment_name",
        "line_count",
        F.col("cost_of_sales").alias("total_cost"),
        F.col("sales").alias("net_sales"),
        "profit",
        safe_divide("cost_sum", "cost_count").alias("avg_cost"),
        safe_divide("price_sum", "price_count").alias("avg_price"),
    )


def segment_tree_rollup(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate each segment together with all its descendants, without double-counting lines."""
    edges = segments.select("segment_id", "parent_id").toDF("node", "parent")
    memberships = find_ancestors(edges).toDF("member_id", "segment_id")
    return _aggregate_member_segments(sales, segments, memberships).select(
        "segment_id",
        "family_size",
        "line_count",
        "units",
        F.col("sales").alias("net_sales"),
    )


def _aggregate_member_segments(
    sales: DataFrame, segments: DataFrame, memberships: DataFrame
) -> DataFrame:
    """For each ``segment_id`` in ``memberships``, aggregate the products in any of its ``member_id`` segments."""
    products = materialize(
        aggregate_totals(sales, "product").filter(F.col("product").isNotNull())
    )
    members = memberships.join(
        segments.withColumnRenamed("segment_id", "member_id"), "member_id"
    )
    member_counts = members.groupBy("segment_id").agg(
        F.count("*").alias("family_size"), F.count_if("inverted").alias("inversions")
    )

    listed_products = (
        normalize_product_names(
            members.select(
                "segment_id",
                "member_id",
                "inverted",
                F.explode("products").alias("product"),
            )
        )
        .distinct()
        .groupBy("segment_id", "product")
        .agg(
            F.count_if("inverted").alias("exclusions"),
            F.bool_or(~F.col("inverted")).alias("included"),
        )
    )
    # A segment with an inverted member contains every product, except those that all its inverted
    # members exclude and no other member includes.
    is_inverted = F.col("inversions") > 0
    is_excluded = (F.col("exclusions") == F.col("inversions")) & ~F.col("included")
    effective_listed = listed_products.join(member_counts, "segment_id").filter(
        ~is_inverted | is_excluded
    )
    listed_totals = aggregate_totals(
        effective_listed.join(products, "product"), "segment_id"
    )

    grand_total = products.select(
        F.struct(*(total(name).alias(name) for name in ADDITIVE_MEASURES))
    ).scalar()
    sign = F.when(is_inverted, -1).otherwise(1)
    return (
        member_counts.join(listed_totals, "segment_id", "left")
        .withColumn("base", F.when(is_inverted, grand_total))
        .withColumns(
            {
                name: F.coalesce(f"base.{name}", F.lit(0))
                + sign * F.coalesce(name, F.lit(0))
                for name in ADDITIVE_MEASURES
            }
        )
    )
