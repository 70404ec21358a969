"""Market basket analysis. A basket is the set of non-empty product names on one invoice of a raw ledger.

All counts are exact, and baskets of every size are included.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_divide, total
from tillbook.operators.cleaning import add_pushdown_barrier
from tillbook.operators.joins import lookup_join, spread
from tillbook.operators.totals import normalize_product_names
from tillbook.storage.scratch import materialize, materialize_to_parquet

# Baskets with more products than this are split into tiles of roughly this size.
TILE_SIZE = 512
_BITS_IN_MASK = 63


class _Baskets:
    """The distinct (``invoice_id``, ``product``) rows of a ledger, and the sizes of their baskets."""

    def __init__(self, ledger: DataFrame, tile_size: int):
        items = normalize_product_names(
            ledger.select("invoice_id", "product").dropna()
        ).filter(F.col("product") != "")
        self.contents = materialize_to_parquet(items.distinct())
        sizes = self.contents.groupBy("invoice_id").agg(F.count("*").alias("size"))
        # Only large baskets keep their invoice ID. All others are aggregated into one row with a null ID.
        group_key = F.when(F.col("size") > tile_size, F.col("invoice_id")).alias(
            "invoice_id"
        )
        stats = materialize(
            sizes.groupBy(group_key).agg(
                F.max("size").alias("size"), F.count("*").alias("baskets")
            )
        )
        self.count = stats.agg(total("baskets")).first()[0]
        self._large = stats.dropna().select("invoice_id", "size")
        self._tile_size = tile_size

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return product pairs that co-occur in at least ``min_baskets`` baskets, with each product's basket count.

        Infrequent products are pruned first, as they cannot be in a frequent pair. A frequent pair
        must also occur outside any ``min_baskets - 1`` baskets, so candidate generation skips the
        largest ones. A bitmask per product records which skipped baskets contain it, and the number
        of bits set in both masks is added to each candidate pair's count.
        """
        largest = self._large.orderBy(F.desc("size"), "invoice_id").take(
            min(min_baskets - 1, _BITS_IN_MASK)
        )
        basket_bit = F.coalesce(
            *(
                F.when(F.col("invoice_id") == basket.invoice_id, 1 << index)
                for index, basket in enumerate(largest)
            ),
            F.lit(0).cast("long"),
        )
        products = materialize(
            self.contents.groupBy("product")
            .agg(F.count("*").alias("baskets"), F.bit_or(basket_bit).alias("mask"))
            .filter(F.col("baskets") >= min_baskets)
            .withColumn("id", F.monotonically_increasing_id())
        )

        items = lookup_join(
            self.contents.filter(basket_bit == 0),
            products.select("product", "id"),
            ["product"],
        )
        pairs = self._count_pairs(items.select("invoice_id", "id"))
        pairs = pairs.filter(F.col("proposed") >= min_baskets - len(largest))
        for side in ("x", "y"):
            product_lookup = products.select(
                F.col("id").alias(f"{side}_id"), F.struct("*").alias(side)
            )
            pairs = lookup_join(pairs, product_lookup, [f"{side}_id"])

        # The product name is the first struct field, so it determines the ordering.
        first = F.least("x", "y")
        second = F.greatest("x", "y")
        return pairs.select(
            first["product"].alias("product_a"),
            second["product"].alias("product_b"),
            (
                F.col("proposed")
                + F.bit_count(F.col("x.mask").bitwiseAND(F.col("y.mask")))
            ).alias("baskets"),
            first["baskets"].alias("baskets_a"),
            second["baskets"].alias("baskets_b"),
        ).filter(F.col("baskets") >= min_baskets)

    def partners_present(self, partners: DataFrame) -> DataFrame:
        """For each product in each basket, collect its frequent ``partners`` in the same basket as ``rest``.

        Small baskets use an array intersection. Large baskets are never collected into an array: they use
        a semi join on each product's partners, so their cost is bounded by the number of frequent pairs.
        """
        items = lookup_join(self.contents, self._large, ["invoice_id"], "left")
        small, large = (
            items.filter(predicate).drop("size")
            for predicate in ("size IS NULL", "size IS NOT NULL")
        )

        baskets = small.groupBy("invoice_id").agg(
            F.sort_array(F.collect_list("product")).alias("basket")
        )
        baskets = (
            baskets.filter(F.size("basket") > 2)
            .groupBy("basket")
            .agg(F.count("*").alias("copies"))
        )
        small_matches = lookup_join(
            baskets.withColumn("product", F.explode("basket")), partners, ["product"]
        ).select(
            "product", F.array_intersect("partners", "basket").alias("rest"), "copies"
        )

        candidates = lookup_join(
            spread(large, "invoice_id", "product"), partners, ["product"]
        )
        candidates = candidates.select(
            "invoice_id", "product", F.explode("partners").alias("partner")
        )
        large_matches = (
            candidates.join(
                large.withColumnRenamed("product", "partner"),
                ["invoice_id", "partner"],
                "left_semi",
            )
            .groupBy("invoice_id", "product")
            .agg(F.sort_array(F.collect_list("partner")).alias("rest"))
            .select("product", "rest", F.lit(1))
        )
        return small_matches.union(large_matches)

    def _count_pairs(self, items: DataFrame) -> DataFrame:
        """Count the baskets containing each pair of product IDs.

        Large baskets are hash-partitioned into tiles, and each pair of tiles forms a separate group.
        Product pairs are aggregated map-side, so only their counts are shuffled.
        """
        num_tiles = F.coalesce(F.ceil(F.col("size") / self._tile_size), F.lit(1))
        tiled = (
            lookup_join(items, self._large, ["invoice_id"], "left")
            .withColumn("tile", F.pmod(F.xxhash64("id"), num_tiles))
            .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        )
        tile, other = F.col("tile"), F.col("other")
        group_keys = ("invoice_id", "low", "high")
        tiled = spread(
            tiled.withColumns(
                {"low": F.least(tile, other), "high": F.greatest(tile, other)}
            ),
            *group_keys,
        )
        tile_pairs = tiled.groupBy(*group_keys).agg(
            F.collect_list(F.when(tile <= other, F.col("id"))).alias("low_ids"),
            F.collect_list(F.when(tile >= other, F.col("id"))).alias("high_ids"),
        )
        return (
            tile_pairs.withColumn("x", F.explode("low_ids"))
            .withColumn("y", F.explode("high_ids"))
            .filter((F.col("low") < F.col("high")) | (F.col("x") < F.col("y")))
            .groupBy(
                F.least("x", "y").alias("x_id"), F.greatest("x", "y").alias("y_id")
            )
            .agg(F.count("*").alias("proposed"))
        )


def find_frequent_pairs(
    ledger: DataFrame, min_baskets: int = 5, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets, and compute their lift."""
    baskets = _Baskets(ledger, tile_size)
    count_ab, count_a, count_b = (
        F.col(name).cast("double") for name in ("baskets", "baskets_a", "baskets_b")
    )
    return baskets.frequent_pairs(min_baskets).withColumn(
        "lift", safe_divide(count_ab * baskets.count, count_a * count_b)
    )


def find_frequent_itemsets(
    ledger: DataFrame,
    min_baskets: int = 10,
    min_support: float = 0.0005,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find itemsets of two or more products that meet both the ``min_baskets`` count and the ``min_support`` fraction.

    Each pass extends the frequent itemsets by one product, only within the baskets that contain them.
    ``rest`` holds an itemset's possible extensions: products in its basket that sort after all its members
    and form a frequent pair with each. These rows are repartitioned before each pass.
    """
    baskets = _Baskets(ledger, tile_size)
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * baskets.count))
    pairs = materialize(baskets.frequent_pairs(min_count))
    sorted_partners = F.sort_array(F.collect_list("product_b")).alias("partners")
    partners = materialize(
        pairs.groupBy(F.col("product_a").alias("product")).agg(sorted_partners)
    )

    singletons = baskets.partners_present(partners).withColumn(
        "products", F.array("product")
    )
    levels = [
        pairs.select(F.array("product_a", "product_b").alias("products"), "baskets")
    ]
    candidates = _grow(singletons)
    while not levels[-1].isEmpty():
        itemsets = levels[-1].select(
            "products", F.element_at("products", -1).alias("product")
        )
        frequent = lookup_join(
            candidates,
            materialize(lookup_join(itemsets, partners, ["product"])),
            ["products"],
        )
        pruned = frequent.select(
            "products", F.array_intersect("partners", "rest").alias("rest"), "copies"
        )
        candidates = _grow(
            materialize_to_parquet(
                add_pushdown_barrier(pruned, "rest").filter(F.size("rest") > 0)
            )
        )
        support_counts = candidates.groupBy("products").agg(
            F.sum("copies").alias("baskets")
        )
        levels.append(materialize(support_counts.filter(F.col("baskets") >= min_count)))

    return reduce(DataFrame.union, levels).select(
        "products",
        F.size("products").cast("long").alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(baskets.count)).alias("support"),
    )


def _grow(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset by each product in ``rest``, merging duplicate occurrences first."""
    deduplicated = occurrences.groupBy("products", "rest").agg(
        F.sum("copies").alias("copies")
    )
    exploded = spread(deduplicated, "rest", "products").withColumn(
        "added", F.explode("rest")
    )
    return exploded.withColumn("products", F.concat("products", F.array("added"))).drop(
        "added"
    )
