import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tillbook.llm.sharding import assign_shards, record_size, write_shards

_RNG = random.Random(3)
TEXTS = [*EDGE_CASE_TEXTS, *("é" * _RNG.randrange(900) for _ in range(600))]
IDS = _RNG.sample(range(-5000, 5000), len(TEXTS))


def brute_force(ids, texts, num_shards):
    sizes = {
        doc_id: len((text or "").encode()) + 16
        for doc_id, text in zip(ids, texts, strict=True)
    }
    assignments = []
    row_counts = Counter()
    offset = 0
    total_size = sum(sizes.values())
    for doc_id, size in sorted(sizes.items()):
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        assignments.append((doc_id, shard, row_counts[shard], offset))
        row_counts[shard] += 1
        offset += size
    return assignments


@pytest.mark.parametrize("shards", [1, 7, 1000])
def test_shard_assignments_match_prefix_sum_reference(spark, as_if_large, shards):
    docs_df = with_conflicting_columns(
        documents(spark, TEXTS, IDS), "shard", "slot", "block", "weight"
    )
    sharded_df = assign_shards(docs_df, shards, record_size())
    assert_same_rows(
        rows(sharded_df, "doc_id", "shard", "slot", "byte_offset"),
        brute_force(IDS, TEXTS, shards),
    )
    assert set(rows(sharded_df, "block", "weight")) == {("clash", "clash")}
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("SinglePartition", "Python", "Arrow")
    )


def test_oversized_document_leaves_adjacent_shards_empty(spark):
    sharded_df = assign_shards(
        documents(spark, ["a", "x" * 3_000_000, "b"]), 5, record_size()
    )
    assert sorted(rows(sharded_df, "doc_id", "shard", "slot")) == [
        (0, 0, 0),
        (1, 2, 0),
        (2, 4, 0),
    ]


def test_null_ids_sort_first_and_duplicate_rows_get_distinct_slots(spark):
    sharded_df = assign_shards(
        documents(spark, ["same"] * 6, [7, 7, 7, 7, None, None]), 3, record_size()
    )
    expected = [(None, 0, 0), (None, 0, 1), (7, 1, 0), (7, 1, 1), (7, 2, 0), (7, 2, 1)]
    assert_same_rows(rows(sharded_df, "doc_id", "shard", "slot"), expected)


def test_hot_key_is_split_across_partitions(spark, as_if_large):
    docs_df = documents(spark, TEXTS, IDS).repartition(8, "doc_id")
    sharded_df = assign_shards(docs_df, 1, record_size(), ["source"])
    slots, partition_ids = zip(
        *rows(sharded_df, "slot", F.spark_partition_id()), strict=True
    )
    assert sorted(slots) == list(range(len(TEXTS))) and len(set(partition_ids)) > 2


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 4, record_size()).count() == 0


def test_written_shards_read_back_in_order(spark, as_if_large, tmp_path):
    write_shards(documents(spark, TEXTS, IDS), f"{tmp_path}/shards", 3)
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written = [
        (row["doc_id"], row["text"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert written == sorted(zip(IDS, TEXTS, strict=True))
