"""Distributed ranks, running totals and medians that never move a whole table or group into one task.

A window over all products, or over a heavily skewed key, runs in a single task. These operators
range-partition rows into ordered blocks instead. Each block is processed independently and then
offset by an aggregate of the preceding blocks. The blocks are checkpointed because Spark picks range
boundaries by sampling, and both steps must see the same boundaries.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import null_safe_join
from tillbook.storage.scratch import materialize

_BLOCK_COLUMN = "_block"


def by_name(column: str = "product") -> Column:
    """Return the tie-breaker used by every ranking: ascending code point order, nulls last."""
    return F.asc_nulls_last(column)


def with_rank(df: DataFrame, *order_by: Column | str, name: str = "rank") -> DataFrame:
    """Sort ``df`` and add a global row number starting at 1. The ordering must have no ties."""
    blocks = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _BLOCK_COLUMN: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    # Collects one row per partition. The generated IDs are consecutive within each partition.
    block_stats = sorted(
        blocks.groupBy(_BLOCK_COLUMN).agg(F.min(name), F.count("*")).collect()
    )
    offsets = np.zeros(block_stats[-1][0] + 1 if block_stats else 1, dtype=np.int64)
    next_rank = 1
    for block_id, first_id, row_count in block_stats:
        offsets[block_id] = next_rank - first_id
        next_rank += row_count
    return blocks.withColumn(
        name, F.col(name) + F.get(F.lit(offsets), _BLOCK_COLUMN)
    ).drop(_BLOCK_COLUMN)


def with_preceding_aggregate(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column], Column],
    value: Column,
    name: str,
    overall: str | None = None,
) -> DataFrame:
    """Add column ``name``: the sum or maximum (``agg_func``) of ``value`` over the group's preceding rows.

    The result is null for a group's first row. If set, ``overall`` names an additional column with
    the same aggregate over the whole group. The ordering must have no ties.
    """
    combine = _COMBINERS[agg_func]
    blocks = materialize(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            _BLOCK_COLUMN, F.spark_partition_id()
        )
    )
    block_keys = [*partition_by, _BLOCK_COLUMN]

    # Only groups that span a block boundary are kept, giving at most two rows per boundary.
    group_window = Window.partitionBy(*partition_by).orderBy(_BLOCK_COLUMN)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cross_block_aggs = (
        blocks.groupBy(*block_keys)
        .agg(agg_func(value).alias("_value"))
        .select(
            *block_keys,
            agg_func(F.col("_value"))
            .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_before"),
            agg_func(F.col("_value")).over(full_group_window).alias("_overall"),
            F.count("*").over(full_group_window).alias("_pieces"),
        )
        .filter(F.col("_pieces") > 1)
    )

    block_window = Window.partitionBy(*block_keys).orderBy(*order_by)
    preceding_agg = agg_func(value).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_columns = [combine(F.col("_before"), preceding_agg).alias(name)]
    if overall:
        block_agg = agg_func(value).over(
            block_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        new_columns.append(F.coalesce("_overall", block_agg).alias(overall))
    return null_safe_join(
        blocks, F.broadcast(cross_block_aggs), block_keys, "left"
    ).select(*df.columns, *new_columns)


def weighted_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's exact median from one row per distinct value with an integer weight.

    Returns the keys, ``weight_col`` summed over the group, and ``median``, which is the mean of the
    two middle values when the total weight is even.
    """
    cumulative = with_preceding_aggregate(
        histogram,
        keys,
        [value_col],
        F.sum,
        F.col(weight_col),
        "_below",
        overall="_total",
    )
    weight_below = F.coalesce("_below", F.lit(0))
    median_rows = cumulative.filter(
        (2 * weight_below <= F.col("_total"))
        & (2 * (weight_below + F.col(weight_col)) >= F.col("_total"))
    )
    return median_rows.groupBy(*keys).agg(
        F.max("_total").alias(weight_col),
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median"),
    )


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


_COMBINERS = {F.sum: _add_ignoring_nulls, F.max: F.greatest}
