"""Skew-aware joins between a large fact table and a lookup table that grows with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillbook.schema import sql_name
from tillbook.storage.scratch import materialize

BROADCAST_LIMIT_SETTING = "tillbook.broadcast.maxBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_FIELD_BYTES = 16
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_HOT_KEYS_PER_TASK = 4


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner and left joins."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_key_aliases), condition, how).drop(
        *right_key_aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure already computed ``rows`` against ``tillbook.broadcast.maxBytes``."""
    variable_length_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    )
    length_terms = "".join(
        f" + zeroifnull(octet_length(string({name})))" for name in variable_length_cols
    )
    estimated_bytes = df.selectExpr(
        f"sum({_FIELD_BYTES * len(df.columns)}L{length_terms})"
    ).first()[0]
    return (estimated_bytes or 0) <= _get_broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` if it fits; otherwise leave it for a shuffle join.

    Use this for evenly distributed join keys. For skewed keys, use `lookup_join`.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with a materialized ``lookup`` that has few rows per key.

    A lookup within the broadcast limit is broadcast to avoid shuffling ``df``. A larger one uses a
    shuffle join in which hot keys are salted across several tasks. The salt is derived from the
    row's content and partition ID, so duplicate rows in different partitions are spread too, and a
    retried task assigns the same salts.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)

    hot_keys = F.broadcast(_find_hot_keys(df, keys))
    num_salts = F.coalesce("_tasks", F.lit(1))
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *map(sql_name, df.columns)), num_salts
    )
    salted = null_safe_join(df, hot_keys, keys, "left").withColumn("_salt", salt)
    replicated = lookup.join(hot_keys, list(keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_tasks")
        .join(replicated.drop("_tasks"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def skew_join_with_counts(
    df: DataFrame, key_counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Inner-join ``df`` with a materialized summary that has one row per key and its row count in ``count_col``.

    Hot keys, which would fill a significant share of one task, use a broadcast join so their rows
    are never shuffled into one partition. There are fewer than `_HOT_KEYS_PER_TASK` of them per task.
    The remaining keys use a shuffle join. ``df`` is scanned twice, so it should be cheap to read.
    """
    threshold = key_counts.select(
        F.sum(count_col) / (_HOT_KEYS_PER_TASK * get_shuffle_partitions(df))
    ).scalar()
    hot_keys = F.broadcast(key_counts.filter(F.col(count_col) > threshold))
    return df.join(hot_keys, list(keys)).unionByName(
        df.join(hot_keys, list(keys), "left_anti").join(key_counts, list(keys))
    )


def split_unique_by_hash(df: DataFrame, hash_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into unique rows and candidate duplicates by a non-null 64-bit hash column.

    Only the hashes are shuffled. Duplicate hashes are recorded in a bitmap sized to fit the broadcast
    limit, so the candidates include a few false positives: unique rows whose bit collides with a
    duplicate's. ``df`` is scanned once eagerly, then once for each returned DataFrame.
    """
    num_words = max(_get_broadcast_limit(df) // (2 * _FIELD_BYTES), 1)
    word_index = F.pmod(F.shiftright(sql_name(hash_col), 6), F.lit(num_words))
    bit_mask = F.expr(f"shiftleft(1L, int({sql_name(hash_col)} & 63))")
    duplicate_hashes = (
        df.groupBy(sql_name(hash_col))
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
    )
    bitmap = materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_unique = F.zeroifnull("_bits").bitwiseAND(bit_mask) == 0
    return joined.filter(is_unique).drop("_word", "_bits"), joined.filter(
        ~is_unique
    ).drop("_word", "_bits")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` across all shuffle partitions ahead of a compute-heavy step.

    Spark otherwise sizes partitions by bytes and would run a small but expensive input in one task.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with more rows than an average shuffle partition. There are fewer such keys than partitions."""
    num_partitions = get_shuffle_partitions(df)
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    rows_per_task = key_counts.select(F.sum("_rows") / num_partitions).scalar()
    return materialize(
        key_counts.select(
            *keys, F.ceil(F.col("_rows") / rows_per_task).alias("_tasks")
        ).filter("_tasks > 1")
    )
