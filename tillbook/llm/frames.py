"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join, spread
from tillbook.storage.scratch import materialize_to_parquet

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
TILE_KEYS = ("group", "low", "high")

_OVERSAMPLING = 2


def row_key() -> Column:
    """Build a key that identifies a row even if its ``doc_id`` is null or not unique. Exact duplicates share a key."""
    return F.struct("doc_id", F.xxhash64("text")).cast(ROW_KEY_TYPE)


def bounded_sample(
    df: DataFrame, key_col: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Deterministically sample at most ``max_rows`` of ``total_rows`` rows by hashing ``key_col``."""
    hash_bucket = F.pmod(F.xxhash64(key_col), F.lit(max(total_rows, 1)))
    return (
        df.filter(hash_bucket < _OVERSAMPLING * max_rows)
        .orderBy(hash_bucket, key_col)
        .limit(max_rows)
    )


def deal_tiles(members: DataFrame) -> DataFrame:
    """Partition the pairwise comparisons in each ``group`` into tiles of bounded size, regardless of group size.

    Each ``host`` row is compared with every guest (non-host) row and, if its group is ``mutual``, with every
    other host. Guests are never compared with each other. Each side is hash-partitioned by ``node`` into blocks
    with a total ``weight`` of about 1. A tile is a pair of blocks, ``low`` (always hosts) and ``high``, which may
    be the same block. Returns each row with its own ``block``, replicated once per tile that needs it.
    ``members`` is read twice.
    """
    block_count_exprs = [
        F.ceil(F.sum(F.when(side, F.col("weight")).otherwise(0)))
        for side in (F.col("host"), ~F.col("host"))
    ]
    block_counts = materialize_to_parquet(
        members.groupBy("group")
        .agg(*block_count_exprs)
        .toDF("group", "host_blocks", "guest_blocks")
    )
    host_blocks = F.col("host_blocks")
    guest_blocks = F.col("guest_blocks")
    node_hash = F.xxhash64("node")
    first_partner = F.when(F.col("host") & ~F.col("mutual"), host_blocks).otherwise(0)
    last_partner = (
        F.when(F.col("host"), host_blocks + guest_blocks).otherwise(host_blocks) - 1
    )
    return (
        lookup_join(members, block_counts, ["group"])
        .filter(first_partner <= last_partner)
        .withColumn(
            "block",
            F.when(F.col("host"), F.pmod(node_hash, host_blocks)).otherwise(
                host_blocks + F.pmod(node_hash, guest_blocks)
            ),
        )
        .withColumn("partner", F.explode(F.sequence(first_partner, last_partner)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("host_blocks", "guest_blocks", "partner", "host", "mutual", "weight")
    )


def repartition_and_sort_tiles(tiles: DataFrame) -> DataFrame:
    """Repartition by tile across all tasks, then sort each partition by tile and ``node``."""
    return spread(tiles, *TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "node")
