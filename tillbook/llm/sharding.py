"""Build contiguous, size-balanced shards from prefix sums of byte sizes, using only built-in Spark functions."""

from collections.abc import Sequence
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.schema import sql_name
from tillbook.storage.scratch import materialize_to_parquet

RECORD_OVERHEAD_BYTES = 16


def record_size(overhead: int = RECORD_OVERHEAD_BYTES) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-record overhead."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + overhead


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add zero-based ``shard``, ``slot`` (consecutive index within a shard) and global ``byte_offset`` columns.

    Rows are sorted by ``order_by`` and the total size is split into equal byte ranges. Each row goes to the
    shard containing its midpoint, so a shard deviates from its target size by at most the largest row.
    Offsets are running totals within each range partition, plus the totals of all preceding partitions.
    The partitions are materialized first because Spark resamples their boundaries on every evaluation.

    Null keys sort first. Ties and duplicate rows get distinct slots in nondeterministic order. Sizes that
    are null or below 1 count as 1. Shards can be empty if there are too few rows or one row spans several.
    Empty input produces empty output, and existing columns with the output names are replaced. All columns
    are shuffled, so pass only those that are needed.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size_col, partition_col, position_col = (
        f"{name}_{uuid4().hex}" for name in ("weight", "block", "position")
    )
    partitioned_df = materialize_to_parquet(
        # Break ties by source partition ID so that even a single hot key is split across several ranges.
        df.withColumns(
            {
                size_col: F.greatest(size.cast("long"), F.lit(1)),
                partition_col: F.spark_partition_id(),
            }
        )
        .repartitionByRange(*order_by, partition_col)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                partition_col: F.spark_partition_id(),
                position_col: F.monotonically_increasing_id(),
            }
        )
    )

    # Collects only one row per partition.
    partition_stats = (
        partitioned_df.groupBy(partition_col)
        .agg(F.sum(size_col), F.count("*"))
        .collect()
    )
    num_partitions = (
        max((partition_id for partition_id, *_ in partition_stats), default=0) + 1
    )
    totals = np.zeros((2, num_partitions + 1), np.int64)
    for partition_id, *stats in partition_stats:
        totals[:, partition_id + 1] = stats
    byte_offsets, row_offsets = totals.cumsum(axis=1)

    window = Window.partitionBy(partition_col).orderBy(position_col)
    end_offset = F.get(F.lit(byte_offsets), partition_col) + F.sum(size_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    doubled_midpoint = (2 * F.col("byte_offset") + F.col(size_col)).cast(
        "decimal(20,0)"
    )
    sharded_df = (
        partitioned_df.repartitionById(num_partitions, partition_col)
        .withColumns(
            {
                "byte_offset": end_offset - F.col(size_col),
                "slot": F.get(F.lit(row_offsets), partition_col)
                + F.row_number().over(window),
            }
        )
        .withColumn(
            "shard",
            F.call_function(
                "div", doubled_midpoint * num_shards, F.lit(2 * int(byte_offsets[-1]))
            ),
        )
        .drop(position_col)
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("slot").alias(position_col))
    passthrough_cols = map(sql_name, df.drop("shard", "slot", "byte_offset").columns)
    return sharded_df.join(F.broadcast(shard_starts_df), "shard").select(
        *passthrough_cols,
        F.col("shard").cast("int"),
        (F.col("slot") - F.col(position_col)).alias("slot"),
        "byte_offset",
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, order_by: Sequence[str] = ("doc_id",)
) -> None:
    """Write ``docs`` as Parquet to the new directory ``path``, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in filename order yields rows in slot order.
    """
    sharded_df = assign_shards(docs, num_shards, record_size(), order_by)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
