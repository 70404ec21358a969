"""Build range predicates from integer keys to prune row groups and pages in sorted Parquet files."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 1024

# Longer predicates would not be compiled. IN lists are avoided because Parquet prunes them only by min and max.
_RANGES_PER_FILTER = 64


def compute_key_ranges(keys_df: DataFrame) -> list[tuple[int, int]]:
    """Return at most `MAX_RANGES` ascending ranges covering ``keys_df``, a materialized single-column DataFrame.

    With `MAX_RANGES` or fewer distinct keys, each gets its own range. Otherwise, keys are grouped into at most
    that many equal-width buckets, and consecutive non-empty buckets are merged into one range.
    """
    keys_df = keys_df.toDF("key").dropna()
    collected_keys = sorted(key for (key,) in keys_df.distinct().take(MAX_RANGES + 1))
    if len(collected_keys) <= MAX_RANGES:
        return [(key, key) for key in collected_keys]

    min_key, max_key = keys_df.agg(F.min("key"), F.max("key")).first()
    shift = ((max_key - min_key) // (MAX_RANGES - 1)).bit_length()
    ranges: list[tuple[int, int]] = []
    for bucket, low, high in sorted(
        keys_df.groupBy(F.shiftright("key", shift))
        .agg(F.min("key"), F.max("key"))
        .collect()
    ):
        is_adjacent = bool(ranges) and ranges[-1][1] >> shift == bucket - 1
        ranges.append((ranges.pop()[0] if is_adjacent else low, high))
    return ranges


def merge_nearby_ranges(
    ranges: list[tuple[int, int]], min_gap: int
) -> list[tuple[int, int]]:
    """Merge ``ranges`` separated by fewer than ``min_gap`` keys. The input must be in ascending order."""
    merged: list[tuple[int, int]] = []
    for low, high in ranges:
        should_merge = bool(merged) and low - merged[-1][1] <= min_gap
        merged.append((merged.pop()[0] if should_merge else low, high))
    return merged


def build_range_filters(column: str, ranges: list[tuple[int, int]]) -> list[str]:
    """Build mutually exclusive SQL predicates that together cover ``ranges``."""
    conditions = (f"{column} >= {low}L AND {column} <= {high}L" for low, high in ranges)
    return [
        " OR ".join(batch) for batch in batched(conditions, _RANGES_PER_FILTER)
    ] or ["false"]
