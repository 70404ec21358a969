import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, ledger, line, results_of, rows, settings
from tillbook.operators import baskets
from tillbook.operators.baskets import find_frequent_itemsets, find_frequent_pairs

_RNG = random.Random(11)
_NAMES = [f"item {letter}" for letter in "abcdefghijkl"]
BASKETS = [
    sorted(_RNG.sample(_NAMES, size))
    for size in [12, 12, 11, 10, 10, 9, 9, 8] + [1, 2, 3, 4] * 5
]


def create_basket_ledger(spark, transactions):
    lines = [
        line(name, invoice=f"T-{i}")
        for i, names in enumerate(transactions)
        for name in [*names, names[0].upper()]
    ]
    return ledger(
        spark,
        [
            *lines,
            line(None),
            line(" ", invoice="no basket"),
            line("item a", invoice=None),
        ],
    )


def test_frequent_pairs_are_exact_with_tiling_and_largest_baskets_handled_separately(
    spark,
):
    item_counts = Counter(name for basket in BASKETS for name in basket)
    pair_counts = Counter(
        pair for basket in BASKETS for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(BASKETS) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 5
    ]
    assert 0 < len(expected) < len(pair_counts)
    assert_same_rows(
        rows(find_frequent_pairs(create_basket_ledger(spark, BASKETS), tile_size=3)),
        expected,
    )


def test_finds_frequent_itemsets_of_all_sizes(spark):
    counts = Counter(
        items
        for basket in BASKETS
        for size in range(2, 13)
        for items in combinations(basket, size)
    )
    expected = [
        (list(items), len(items), count, count / len(BASKETS))
        for items, count in counts.items()
        if count >= 5
    ]
    assert max(size for _, size, _, _ in expected) >= 5
    itemsets_df = find_frequent_itemsets(
        create_basket_ledger(spark, BASKETS),
        min_baskets=2,
        min_support=0.15,
        tile_size=5,
    )
    assert_same_rows(rows(itemsets_df), expected)


def get_partition_sizes(df):
    return [
        row_count for _, row_count in rows(df.groupBy(F.spark_partition_id()).count())
    ]


def test_large_basket_stays_distributed_despite_partition_coalescing(spark):
    names = [f"item {i:03}" for i in range(200)]
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}), results_of(
        baskets, "spread"
    ) as repartitioned_dfs:
        assert (
            find_frequent_pairs(
                create_basket_ledger(spark, [names]), min_baskets=1, tile_size=16
            ).count()
            == 200 * 199 / 2
        )
        partition_sizes = get_partition_sizes(repartitioned_dfs[0])
    assert len(partition_sizes) > 12 and max(partition_sizes) < sum(partition_sizes) / 4


def test_large_basket_itemset_expansion_is_distributed_and_uses_only_frequent_pairs(
    spark,
):
    names = [f"item {i:03}" for i in range(300)]
    triples = [names[start : start + 3] for start in range(0, 300, 3)]
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}), results_of(
        baskets, "_grow"
    ) as candidate_dfs:
        itemsets_df = find_frequent_itemsets(
            create_basket_ledger(spark, [names, *triples]),
            min_baskets=2,
            min_support=0,
            tile_size=16,
        )
        partition_sizes = get_partition_sizes(candidate_dfs[0])
    assert sorted(rows(itemsets_df.filter("set_size > 2"), "products", "baskets")) == [
        (triple, 2) for triple in triples
    ]
    assert sum(partition_sizes) == 300 and len(partition_sizes) > 12
