"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets form an equivalence class, represented by a single *node*.
2. Nodes that match in a band share a bucket. Buckets with the same minimum node are merged into a *group*, so
   each text is shuffled once per group rather than once per band.
3. A task compares a group's full shingle sets and emits only a spanning forest of the edges. Oversized groups
   are partitioned into blocks twice, with different hashes. Blocks from the two rounds overlap, which connects
   a large cluster of near duplicates at a cost linear in its size.
4. Unresolved nodes in oversized groups are checked exactly. A node is pruned if its component shares too few
   shingles with all other components to reach the threshold, which eliminates groups that share only
   boilerplate. The rest are compared in tiles, skipping pairs within the group's largest component.

Candidate pairs are never materialized or capped. An edge is missed only if its nodes match in no band.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import RaggedArray, sizes_to_bounds, run_starts
from tillbook.llm.frames import TILE_KEYS, deal_tiles, repartition_and_sort_tiles
from tillbook.llm.shingles import (
    CirculantMinHash,
    band_count,
    cluster_by_jaccard,
    shingle_sets,
)
from tillbook.llm.tasks import (
    WorkerLocal,
    split_batches_by_key,
    map_batches,
    iter_text_slices,
    iter_group_batches,
    sanitized_text,
)
from tillbook.operators.joins import (
    broadcast_if_small,
    skew_join_with_counts,
    lookup_join,
)
from tillbook.operators.links import with_connected_component
from tillbook.storage.scratch import materialize_to_parquet

_BLOCK_SHINGLES = 1 << 19
_BLOCKING_ROUNDS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    A pair exactly at ``threshold`` is missed with probability at most ``miss_probability``, and more similar pairs
    far less often. Each task compares blocks of about ``block_documents`` texts, or fewer if the texts are long.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    block_documents: int = 256

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the miss probability in (0, 1)"
            )
        if self.shingle_words < 1 or self.block_documents < 2:
            raise ValueError("A shingle needs a word, and a block two documents")


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) by the Jaccard similarity of word shingles over the full text.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component), ``kept`` (whether ``doc_id`` equals ``component_id``) and ``n_rows``. The threshold is inclusive.
    Shingles are compared by their 64-bit hashes.

    Texts that are null or have no words never match. The ``n_rows`` rows sharing an id are treated as one
    document, using the text with the highest hash. Rows with a null id and all other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), sanitized_text()
    )
    signatures = materialize_to_parquet(_compute_signatures(texts, config))
    classes = materialize_to_parquet(
        signatures.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            *(F.any_value(name).alias(name) for name in ("n_shingles", "buckets")),
        )
    )
    components = _assign_components(
        classes, texts.withColumnRenamed("doc_id", "node"), config
    )
    return skew_join_with_counts(
        signatures, components, ["fingerprint"], "copies"
    ).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("doc_id") == F.col("component")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per `find_near_duplicates` component. Rows with a null id are always kept."""
    affected = materialize_to_parquet(
        find_near_duplicates(docs, config)
        .filter("NOT kept OR n_rows > 1")
        .select("doc_id", "kept")
    )
    join_cond = docs["doc_id"] == affected["doc_id"]
    unaffected = docs.join(broadcast_if_small(affected), join_cond, "left_anti")
    duplicate_ids = affected.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected
    canonical_row = F.max_by(F.struct("*"), F.xxhash64(sanitized_text())).alias("row")
    return unaffected.union(
        docs.join(duplicate_ids, join_cond, "left_semi")
        .groupBy("doc_id")
        .agg(canonical_row)
        .select("row.*")
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    n_bands = band_count(config.threshold, config.miss_probability)
    hashers = WorkerLocal(texts.sparkSession, partial(CirculantMinHash, n_bands))
    signatures = map_batches(
        texts.withColumn("text_hash", F.xxhash64("text")),
        partial(_compute_batch_signatures, hashers=hashers, width=config.shingle_words),
        "doc_id long, text_hash long, n_shingles long, fingerprint binary, buckets array<long>",
    )
    canonical_row = F.max_by(
        F.struct("n_shingles", "fingerprint", "buckets"), "text_hash"
    ).alias("chosen")
    return (
        signatures.groupBy("doc_id")
        .agg(canonical_row, F.count("*").alias("n_rows"))
        .select("doc_id", "chosen.*", "n_rows")
    )


def _assign_components(
    classes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each equivalence class its connected ``component`` and materialize the result."""
    members = materialize_to_parquet(_group_members(classes, config))
    candidates = texts.join(
        broadcast_if_small(members.select("node")), "node", "left_semi"
    )
    texts = materialize_to_parquet(
        candidates.groupBy("node").agg(
            F.max_by("text", F.xxhash64("text")).alias("text")
        )
    )
    oversized_groups = materialize_to_parquet(
        members.groupBy("group")
        .agg(F.ceil(F.sum("weight")).alias("blocks"))
        .filter("blocks > 1")
    )
    members = lookup_join(members, oversized_groups, ["group"], "left")

    edges = _find_verified_edges(_assign_tiles(members), texts, config)
    components = materialize_to_parquet(
        with_connected_component(classes.select("node", "fingerprint", "copies"), edges)
    )
    if oversized_groups.isEmpty():
        return components

    oversized_members = members.filter("blocks > 1").join(
        components.select("node", "component"), "node"
    )
    unresolved = _filter_multi_component_groups(
        _filter_by_shingle_overlap(
            _filter_multi_component_groups(oversized_members), texts, config
        )
    )
    tiles = deal_tiles(
        unresolved.withColumns(
            {"host": F.col("component") != F.col("largest"), "mutual": F.lit(True)}
        )
    )
    component_edges = _find_verified_edges(
        tiles.withColumn("label", F.col("component")), texts, config
    )
    return materialize_to_parquet(
        with_connected_component(
            components.withColumn("node", F.col("component")), component_edges
        )
    )


def _group_members(classes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the nodes of each ``group``, with the fraction of a block each node occupies as ``weight``."""
    node_buckets = classes.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("group"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    members = skew_join_with_counts(
        node_buckets, materialize_to_parquet(shared_buckets), ["bucket"], "nodes"
    ).select("group", "node", "n_shingles")
    weight = F.greatest(
        F.col("n_shingles") / _BLOCK_SHINGLES, F.lit(1 / config.block_documents)
    )
    return members.distinct().withColumn("weight", F.least(weight, F.lit(0.5)))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile to each small group, and one tile per block and round to each oversized group."""
    rounds = F.sequence(
        F.lit(1), F.when(F.col("blocks") > 1, _BLOCKING_ROUNDS).otherwise(1)
    )
    block = F.pmod(F.xxhash64("node", "low"), F.coalesce("blocks", F.lit(1)))
    return members.withColumn("low", F.explode(rounds)).withColumns(
        {"high": block, "label": F.col("node")}
    )


def _find_verified_edges(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough edges between ``label`` values to connect all matching nodes within each tile."""
    tiles = repartition_and_sort_tiles(
        texts.join(
            broadcast_if_small(assignments.select(*TILE_KEYS, "node", "label")), "node"
        )
    )
    verify = partial(
        _verify_tiles,
        width=config.shingle_words,
        threshold=_to_fraction(config.threshold),
    )
    return map_batches(tiles, verify, "node long, target long")


def _filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Keep members of groups that span multiple components, and add each group's ``largest`` component."""
    members = materialize_to_parquet(members.drop("largest"))
    multi_component_groups = (
        members.groupBy("group", "component")
        .agg(F.count("*").alias("nodes"))
        .groupBy("group")
        .agg(
            F.max_by("component", "nodes").alias("largest"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    return lookup_join(
        members,
        materialize_to_parquet(multi_component_groups.drop("components")),
        ["group"],
    )


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members whose component shares enough shingles with other components for a match to be possible."""
    nodes = materialize_to_parquet(members.select("node", "component").distinct())
    component_texts = texts.join(
        broadcast_if_small(nodes), "node"
    ).sortWithinPartitions("component")
    explode_shingles = partial(_component_shingles, width=config.shingle_words)
    shingles = map_batches(
        component_texts, explode_shingles, "component long, shingle long"
    ).distinct()
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("component").alias("component"), F.count("*").alias("holders")
    )
    all_shingles = shingles.select("component", F.lit(1).alias("shared"))
    exclusive_shingles = shingle_counts.filter("holders = 1").select(
        "component", F.lit(-1).alias("shared")
    )
    shared_counts = (
        all_shingles.union(exclusive_shingles)
        .groupBy("component")
        .agg(F.sum("shared").alias("shared"))
    )
    threshold = _to_fraction(config.threshold)
    can_match = (
        F.col("shared") * threshold.denominator
        >= F.col("n_shingles") * threshold.numerator
    )
    return (
        lookup_join(members, materialize_to_parquet(shared_counts), ["component"])
        .filter(can_match)
        .drop("shared")
    )


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(1_000_000)


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch], hashers: WorkerLocal, width: int
) -> Iterator[list]:
    for batch in iter_text_slices(batches):
        sets = shingle_sets(batch["text"], width)
        sizes = np.array([len(shingles) for shingles in sets])
        # A document with no shingles gets no buckets and forms its own equivalence class.
        fingerprints = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else doc_id.tobytes()
            for doc_id, shingles in zip(batch["doc_id"].to_numpy(), sets)
        ]
        buckets = hashers.value.buckets(sets)
        bucket_lists = RaggedArray(
            buckets[sizes > 0].ravel(), sizes_to_bounds((sizes > 0) * buckets.shape[1])
        )
        yield [
            batch["doc_id"],
            batch["text_hash"],
            sizes,
            fingerprints,
            bucket_lists.as_lists(),
        ]


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[list]:
    for tile in iter_group_batches(batches, *TILE_KEYS):
        sets = [
            shingles
            for batch in iter_text_slices([tile])
            for shingles in shingle_sets(batch["text"], width)
        ]
        labels = tile["label"].to_numpy()
        targets = labels[cluster_by_jaccard(sets, threshold)]
        if (is_edge := labels != targets).any():
            yield [labels[is_edge], targets[is_edge]]


def _component_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[list]:
    for batch in iter_text_slices(batches):
        sets = iter(shingle_sets(batch["text"], width))
        components, unions = [], []
        for (component,), component_rows in split_batches_by_key([batch], "component"):
            shingles = np.sort(
                np.concatenate([next(sets) for _ in range(len(component_rows))])
            )
            components.append(component)
            unions.append(shingles[run_starts(shingles)])
        yield [
            np.repeat(components, [len(shingles) for shingles in unions]),
            np.concatenate(unions).view(np.int64),
        ]
