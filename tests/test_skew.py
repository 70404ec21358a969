"""Tests for the skew-handling operators that avoid processing a hot key or an entire table in a single task."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, get_physical_plan, rows, settings
from tillbook.operators.joins import (
    skew_join_with_counts,
    lookup_join,
    split_unique_by_hash,
)
from tillbook.operators.ordered import (
    by_name,
    weighted_median,
    with_preceding_aggregate,
    with_rank,
)
from tillbook.storage.scratch import materialize

_RNG = random.Random(7)
SKEWED_ROWS = [
    (
        row_id,
        _RNG.choice(["hot", None, f"key {_RNG.randrange(40)}"]),
        _RNG.choice([None, -5, 1, 2, 30]),
    )
    for row_id in range(600)
]


@pytest.fixture
def skewed(spark):
    return create_df(spark, "id bigint, key string, amount bigint", SKEWED_ROWS)


def test_ranks_are_consecutive_across_partitions(skewed, as_if_large):
    ranked_df = with_rank(skewed, by_name("key"), F.desc("id"))
    sorted_rows = sorted(SKEWED_ROWS, key=lambda row: (row[1] is None, row[1], -row[0]))
    assert rows(ranked_df) == [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    assert ranked_df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize(("merge", "brute_force"), [(F.sum, sum), (F.max, max)])
def test_running_aggregates_accumulate_across_partitions(
    skewed, as_if_large, merge, brute_force
):
    def agg_before(key, end):
        amounts = [
            amount
            for _, row_key, amount in SKEWED_ROWS[:end]
            if row_key == key and amount is not None
        ]
        return brute_force(amounts) if amounts else None

    result = with_preceding_aggregate(
        skewed, ["key"], ["id"], merge, F.col("amount"), "earlier", overall="whole"
    )
    assert_same_rows(
        rows(result),
        [
            (*row, agg_before(row[1], row[0]), agg_before(row[1], None))
            for row in SKEWED_ROWS
        ],
    )


def test_weighted_median_is_exact(skewed, as_if_large):
    amounts_by_key = defaultdict(list)
    for _, key, amount in SKEWED_ROWS:
        amounts_by_key[key] += [amount] * (amount is not None)
    histogram_df = skewed.dropna(subset="amount").groupBy("key", "amount").count()
    expected = [
        (key, len(values), float(statistics.median(values)))
        for key, values in amounts_by_key.items()
        if values
    ]
    assert_same_rows(
        rows(weighted_median(histogram_df, ["key"], "amount", "count")), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(spark, skewed, as_if_large, how):
    lookup_df = create_df(
        spark,
        "key string, note int",
        [("hot", 1), ("hot", 2), (None, 3), ("key 1", 4), ("unused", 5)],
    )
    assert_same_rows(
        rows(lookup_join(skewed, lookup_df, ["key"], how)),
        rows(skewed.join(lookup_df, "key", how)),
    )


def test_large_lookup_join_distributes_hot_keys_across_partitions(
    spark, skewed, as_if_large
):
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        joined_df = lookup_join(
            skewed,
            create_df(spark, "key string, note int", [("hot", 1)]),
            ["key"],
            "left",
        )
        partitions_per_key = dict(
            rows(
                joined_df.withColumn("task", F.spark_partition_id())
                .groupBy("key")
                .agg(F.count_distinct("task"))
            )
        )
    assert (
        partitions_per_key["hot"] > 3
        and partitions_per_key[None] > 3
        and partitions_per_key["key 1"] == 1
    )


def test_large_lookup_join_distributes_duplicate_rows_across_partitions(
    spark, as_if_large
):
    duplicates_df = spark.range(0, 6000, numPartitions=48).select(
        F.when(F.col("id") >= 0, "hot").alias("key")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        joined_df = lookup_join(
            duplicates_df,
            create_df(spark, "key string, note int", [("hot", 1)]),
            ["key"],
        )
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) <= 2000


def test_skew_join_with_counts_does_not_shuffle_hot_keys(skewed, as_if_large):
    counts_df = materialize(skewed.groupBy("key").count())
    joined_df = skew_join_with_counts(
        skewed.repartition(5, "id"), counts_df, ["key"], "count"
    )
    assert_same_rows(rows(joined_df), rows(skewed.join(counts_df, "key")))
    assert (
        len(
            {
                partition
                for key, partition in rows(joined_df, "key", F.spark_partition_id())
                if key == "hot"
            }
        )
        == 5
    )


def test_small_lookup_join_avoids_shuffle(spark, skewed):
    assert "hashpartitioning" not in get_physical_plan(
        lookup_join(skewed, create_df(spark, "key string", [("hot",)]), ["key"])
    )


@pytest.mark.parametrize("max_bytes", ["0", "1000000"])
def test_duplicate_hashes_are_never_marked_unique_regardless_of_bitmap_size(
    spark, max_bytes
):
    duplicates = [-(2**63), -1, 0, 63, 2**63 - 1]
    digests = [(digest,) for digest in [*duplicates, *duplicates, *range(1000, 1200)]]
    with settings(spark, {"tillbook.broadcast.maxBytes": max_bytes}):
        unique, candidates = map(
            rows,
            split_unique_by_hash(create_df(spark, "digest bigint", digests), "digest"),
        )
    assert sorted(unique + candidates) == sorted(digests)
    assert len(unique) > 190 and not any(digest in duplicates for (digest,) in unique)
