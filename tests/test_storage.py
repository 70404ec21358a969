from types import SimpleNamespace

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tests.helpers import create_df, get_physical_plan, results_of, rows, settings
from tillbook.storage import scratch
from tillbook.storage.key_ranges import (
    MAX_RANGES,
    merge_nearby_ranges,
    compute_key_ranges,
)
from tillbook.storage.store import Store, Table

NUMBERS = Table("numbers", "n bigint", partition="n % 3")
LOG = Table("log", "n bigint")


def create_numbers_df(spark, *values):
    return create_df(spark, "n bigint", [(value,) for value in values])


def read_stored_values(store, table, partitions=None):
    return sorted(value for (value,) in rows(store.read(table, partitions)))


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert read_stored_values(store, NUMBERS) == []
    with store.transaction() as txn:
        txn.append(NUMBERS, create_numbers_df(spark, -1, 0, 1, 2, 4))
    snapshot_df = store.read(NUMBERS)
    with store.transaction() as txn:
        txn.replace(NUMBERS, create_numbers_df(spark, 7), partitions={1, 2})
        txn.notes["progress"] = "half"

    reopened = Store(spark, str(tmp_path))
    assert (
        read_stored_values(reopened, NUMBERS),
        read_stored_values(reopened, NUMBERS, {-1}),
    ) == ([-1, 0, 7], [-1])
    assert reopened.notes == {"progress": "half"}
    assert snapshot_df.count() == 5
    assert [folder.rsplit("/", 1)[1] for folder in reopened.obsolete_folders()] == [
        "part=1",
        "part=2",
    ]


def test_partition_sizes_use_parquet_footers_of_current_files(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.partition_sizes(NUMBERS) == {}
    with store.transaction() as txn:
        txn.append(NUMBERS, create_numbers_df(spark, -1, 0, 3, 1, 4, 2))
    with store.transaction() as txn:
        txn.replace(NUMBERS, create_numbers_df(spark, 6, 7), partitions={1, 2})
    with results_of(GroupedData, "count") as count_dfs:
        assert store.partition_sizes(NUMBERS) == {-1: 1, 0: 3, 1: 1}
    assert count_dfs and all(
        "PushedAggregation: [COUNT(*)]" in get_physical_plan(df) for df in count_dfs
    )


def test_replace_split_overwrites_both_tables_in_separate_folders(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    odd_table = Table("odd", "n bigint, half bigint")
    for values, expected_evens, expected_odds in (
        ((2, 3, 4, None), [2, 4], [(3, 1)]),
        ((6,), [6], []),
    ):
        flagged_df = create_numbers_df(spark, *values).selectExpr(
            "n", "n div 2 AS half", "n % 2 = 1 AS is_odd"
        )
        with store.transaction() as txn:
            txn.replace_split(LOG, odd_table, flagged_df, "is_odd")
        reopened = Store(spark, str(tmp_path))
        assert (read_stored_values(reopened, LOG), rows(reopened.read(odd_table))) == (
            expected_evens,
            expected_odds,
        )
        assert all(
            f"/{table.name}/" in path
            for table in (LOG, odd_table)
            for path in reopened.read(table).inputFiles()
        )


@pytest.mark.parametrize("table", [LOG, NUMBERS])
def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch, table):
    monkeypatch.setattr("tillbook.storage.store.FOLDERS_PER_MERGE", 3)
    folder_counts = []
    for run in range(10):
        store = Store(spark, str(tmp_path))
        with store.transaction() as txn:
            txn.append(table, create_numbers_df(spark, 3 * run))
        folder_counts.append(
            len({path.rsplit("/", 1)[0] for path in store.read(table).inputFiles()})
        )
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert read_stored_values(store, table) == list(range(0, 30, 3))


@pytest.mark.parametrize("count", [0, 150, 3000])
def test_key_ranges_cover_each_key_exactly_once(spark, tmp_path, count):
    keys = [-(2**63), 2**63 - 1, *range(0, 2 * count, 2)][:count]
    table = Table("sorted", "n bigint", key="n")
    store = Store(spark, str(tmp_path))
    with store.transaction() as txn:
        txn.append(table, create_numbers_df(spark, 2**62, *keys))
    ranges = compute_key_ranges(create_numbers_df(spark, None, *keys, *keys))
    assert len(ranges) <= MAX_RANGES
    assert sorted(rows(store.read_ranges(table, ranges))) == [
        (key,) for key in sorted(keys)
    ]


def test_ranges_are_merged_only_within_max_gap():
    min_long = -(2**63)
    assert merge_nearby_ranges(
        [(min_long, min_long), (1, 5), (15, 15), (20, 30), (41, 41)], 10
    ) == [
        (min_long, min_long),
        (1, 30),
        (41, 41),
    ]
    assert merge_nearby_ranges([], 10) == []


def test_failed_write_aborts_transaction(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction() as txn:
        txn.append(LOG, create_numbers_df(spark, 1))
    with pytest.raises(Exception, match="lost"), store.transaction() as txn:
        txn.replace(LOG, create_numbers_df(spark, 2))
        txn.append(NUMBERS, spark.range(1).select(F.raise_error("lost").alias("n")))
        txn.notes["progress"] = "done"

    for reader in (store, Store(spark, str(tmp_path))):
        assert (read_stored_values(reader, LOG), reader.notes, reader.version) == (
            [1],
            {},
            1,
        )


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.transaction() as txn:
        txn.notes["writer"] = "first"
    with pytest.raises(FileExistsError), second_writer.transaction() as txn:
        txn.notes["writer"] = "second"
    assert Store(spark, str(tmp_path)).notes == {"writer": "first"}


def test_scratch_tables_use_configured_shared_folder(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            materialized_df = scratch.materialize_to_parquet(
                create_numbers_df(spark, 1)
            )
    assert materialized_df.inputFiles() and all(
        str(tmp_path) in path for path in materialized_df.inputFiles()
    )


def test_shared_folder_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
