"""Find near-duplicate embeddings with an exact range join in the metric space of unit vectors.

A cosine similarity of at least ``t`` equals a distance of at most ``r = sqrt(2 - 2t)``. Pivots more than ``2r``
apart partition the sphere into cells, and the triangle inequality determines where each vector is replicated:

- Vectors within ``r / 2`` of a pivot form its *ball*. They all match each other, so they are counted without
  pairwise comparison. Other vectors can only match them from within ``1.5 r`` of the pivot, and those are
  replicated to the ball.
- Every other vector is assigned to the *region* of its nearest pivot. The segment between two matching vectors
  in different regions crosses the hyperplane bisecting the two pivots. One of them therefore lies within
  ``r / 2`` of that hyperplane, and is replicated to the other's region.

Cells are then joined independently, in tiles of bounded size. Pivot selection affects cost, never the result.
Identical vectors are deduplicated into one *node* before the join, weighted by their number of copies.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import RaggedArray, sizes_to_bounds, union_sets
from tillbook.llm.frames import (
    TILE_KEYS,
    bounded_sample,
    deal_tiles,
    repartition_and_sort_tiles,
)
from tillbook.llm.tasks import (
    WorkerLocal,
    map_batches,
    slice_by_size,
    iter_group_batches,
)
from tillbook.operators.joins import skew_join_with_counts
from tillbook.operators.links import with_connected_component
from tillbook.storage.scratch import materialize_to_parquet

# Cell ID = dimension * _CELLS_PER_DIMENSION + 2 * pivot index, plus 1 for a ball.
_CELLS_PER_DIMENSION = 1 << 20
_MIN_PIVOTS = 32
_CELLS_PER_BLOCK = 4
_BLOCK_COMPONENTS = 1 << 21
_MATRIX_SIDE = 512
_MATRIX_ENTRIES = _MATRIX_SIDE**2
_FINGERPRINT_TYPE = "struct<first: long, second: long>"

# Tolerance well above floating-point error, so vectors on a cell boundary are replicated rather than missed.
_SLACK = 1e-6


def find_vector_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    block_rows: int = 16384,
    max_pivots: int = 8192,
) -> DataFrame:
    """Match all ``vectors`` (``vec_id``, ``embedding``) whose float64 cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (the smallest ID in
    its connected component) and ``kept`` (whether that ID is its own). Matching pairs are never materialized:
    each tile emits counts and a spanning forest. Pivots come from a sample of at most ``max_pivots`` vectors.
    A task holds two blocks of about ``block_rows`` vectors, fewer at high dimensions. Identical vectors are
    deduplicated by their 128-bit hash before comparison.

    Vectors that are null, empty or zero, or have a null or non-finite component, match nothing. Vectors of
    different dimensions never match. Rows with a null ID match nothing and are kept. Rows that share an ID
    all get the result of their valid vector with the greatest hash. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < 2 * max_pivots <= _CELLS_PER_DIMENSION:
        raise ValueError(
            f"The threshold must be in (0, 1], and the pivots from 1 to {_CELLS_PER_DIMENSION // 2}"
        )
    radius = float(_chord_distance(threshold))
    valid_vectors = vectors.select(
        F.col("vec_id").cast("long").alias("node"), "embedding"
    ).filter(
        F.col("node").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        & F.exists("embedding", lambda value: value != 0)
    )
    row_count = vectors.count()
    # Keep cells well below the block size: a cell spanning several blocks needs several copies of each replica.
    num_cells = min(
        max(_CELLS_PER_BLOCK * row_count // block_rows, _MIN_PIVOTS), max_pivots
    )
    sample = bounded_sample(valid_vectors, "node", num_cells, row_count)
    pivots = _choose_pivots(sample.toArrow(), radius)

    kind = np.dtype(
        "<f4" if dict(valid_vectors.dtypes)["embedding"] == "array<float>" else "<f8"
    )
    valid_vectors = valid_vectors.withColumn("fingerprint", _fingerprint())
    fingerprints = materialize_to_parquet(
        valid_vectors.groupBy("node").agg(F.max("fingerprint").alias("fingerprint"))
    )
    assigned_nodes = materialize_to_parquet(
        _assign_cells(
            _deduplicate_vectors(valid_vectors, fingerprints), pivots, radius, kind
        )
    )
    edges = materialize_to_parquet(
        _find_similarity_edges(assigned_nodes, threshold, block_rows, kind).unionByName(
            _certain_links(assigned_nodes)
        )
    )

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = with_connected_component(degrees, edges.select("node", "target"))
    nodes = materialize_to_parquet(
        nodes.join(assigned_nodes.select("node", "fingerprint", "copies"), "node")
    )
    matched = skew_join_with_counts(
        fingerprints.withColumnRenamed("node", "vec_id"),
        nodes,
        ["fingerprint"],
        "copies",
    )
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(matched, "vec_id", "left")
        .select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def _fingerprint() -> Column:
    return F.struct(*(F.xxhash64(F.lit(seed), "embedding") for seed in (1, 2))).cast(
        _FINGERPRINT_TYPE
    )


def _deduplicate_vectors(
    valid_vectors: DataFrame, fingerprints: DataFrame
) -> DataFrame:
    """Return one vector per distinct hash in ``fingerprints``, with its smallest ID and number of ``copies``."""
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("node").alias("node"), F.count("*").alias("copies")
    )
    return (
        valid_vectors.groupBy("fingerprint")
        .agg(F.any_value("embedding").alias("embedding"))
        .join(nodes, "fingerprint")
    )


def _assign_cells(
    nodes: DataFrame, pivots: dict[int, np.ndarray], radius: float, kind: np.dtype
) -> DataFrame:
    """Assign each node its ``home`` cell and the cells it is replicated to (``visits``).

    The ``vector`` column holds raw bytes of dtype ``kind``, which Spark copies much faster than an array.
    """
    assign_batches = partial(
        _place,
        pivots=WorkerLocal(nodes.sparkSession, lambda: pivots),
        radius=radius,
        kind=kind,
    )
    schema = f"node long, copies long, fingerprint {_FINGERPRINT_TYPE}, vector binary, home long, visits array<long>"
    return map_batches(nodes, assign_batches, schema)


def _certain_links(assigned_nodes: DataFrame) -> DataFrame:
    """Return the edges that need no comparison: within a ball, and between exact duplicates outside the balls."""
    in_ball = F.col("home") % 2 == 1
    ball_nodes = assigned_nodes.filter(in_ball)
    duplicated_nodes = assigned_nodes.filter(~in_ball & (F.col("copies") > 1))
    # At most one row per pivot, so this is safe to broadcast.
    balls = ball_nodes.groupBy("home").agg(
        (F.sum("copies") - 1).alias("n_links"), F.min("node").alias("target")
    )
    ball_edges = ball_nodes.join(F.broadcast(balls), "home").select(
        "node", "n_links", "target"
    )
    return ball_edges.union(
        duplicated_nodes.select("node", F.col("copies") - 1, "node")
    )


def _find_similarity_edges(
    assigned_nodes: DataFrame, threshold: float, block_rows: int, kind: np.dtype
) -> DataFrame:
    is_home_cell = F.col("group") == F.col("home")
    replicated = assigned_nodes.drop("fingerprint").withColumn(
        "group", F.explode(F.array_append("visits", F.col("home")))
    )
    members = replicated.withColumns(
        {
            "visits": F.when(is_home_cell, F.col("visits")),
            "host": is_home_cell,
            "mutual": F.col("group") % 2 == 0,
            "weight": F.greatest(
                F.lit(1 / block_rows),
                F.length("vector") / (kind.itemsize * _BLOCK_COMPONENTS),
            ),
        }
    )
    compute_edges = partial(_compute_tile_edges, threshold=threshold, kind=kind)
    return map_batches(
        repartition_and_sort_tiles(deal_tiles(members)),
        compute_edges,
        "node long, n_links long, target long",
    )


def _chord_distance(cosines):
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _group_by_dimension[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows,
) -> Iterator[tuple[int, Rows]]:
    dimensions = pc.list_value_length(rows["embedding"])
    return (
        (dimension.as_py(), rows.filter(pc.equal(dimensions, dimension)))
        for dimension in dimensions.unique()
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


def _rescale_vectors(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, preserving cosines while preventing overflow when squaring."""
    matrix = matrix.astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(sample: pa.Table, radius: float) -> dict[int, np.ndarray]:
    """Select pivots more than ``2 * radius`` apart for each embedding dimension.

    Candidates are the centroids of each sampled vector's neighborhood, chosen greedily, densest first. This
    centers a ball on each large cluster of near duplicates and stops a nearby outlier from displacing it.
    """
    pivots = {}
    for dimension, rows in _group_by_dimension(sample):
        units = _l2_normalize(_rescale_vectors(_to_embedding_matrix(rows)))
        neighbor_sums = np.stack(
            [
                (_chord_distance(units @ unit) <= radius + _SLACK) @ units
                for unit in units
            ]
        )
        candidates = _l2_normalize(
            neighbor_sums[
                np.argsort(-np.linalg.norm(neighbor_sums, axis=1), kind="stable")
            ]
        )
        is_selected = np.ones(len(rows), bool)
        for index, candidate in enumerate(candidates):
            if is_selected[index]:
                is_selected[index + 1 :] &= (
                    _chord_distance(candidates[index + 1 :] @ candidate)
                    > 2 * radius + _SLACK
                )
        pivots[dimension] = candidates[is_selected]
    return pivots


def _place(
    batches: Iterator[pa.RecordBatch],
    pivots: WorkerLocal,
    radius: float,
    kind: np.dtype,
) -> Iterator[list]:
    for batch in batches:
        for dimension, rows in _group_by_dimension(batch):
            # Fall back to an arbitrary pivot for dimensions too rare to appear in the sample.
            pivot_matrix = pivots.value.get(dimension, np.eye(1, dimension))
            cell_offset = dimension * _CELLS_PER_DIMENSION
            for chunk in slice_by_size(
                np.full(len(rows), len(pivot_matrix) + dimension), _MATRIX_ENTRIES
            ):
                matrix = _to_embedding_matrix(rows[chunk]).astype(kind)
                home_cells, replica_mask = _compute_cell_membership(
                    _l2_normalize(_rescale_vectors(matrix)), pivot_matrix, radius
                )
                replica_cells = RaggedArray(
                    cell_offset + replica_mask.nonzero()[1],
                    sizes_to_bounds(replica_mask.sum(axis=1)),
                )
                passthrough_columns = (
                    rows[chunk].select(["node", "copies", "fingerprint"]).columns
                )
                yield [
                    *passthrough_columns,
                    [vector.tobytes() for vector in matrix],
                    cell_offset + home_cells,
                    replica_cells.as_lists(),
                ]


def _compute_cell_membership(
    units: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a boolean mask of the cells it is replicated to."""
    cosines = units @ pivots.T
    nearest = cosines.argmax(axis=1)
    max_cosines = cosines.max(axis=1)
    in_ball = _chord_distance(max_cosines) <= radius / 2 - _SLACK
    near_boundary = max_cosines[:, None] - cosines <= (
        radius / 2 + _SLACK
    ) * _chord_distance(pivots[nearest] @ pivots.T)
    near_boundary[np.arange(len(units)), nearest] = False
    near_ball = _chord_distance(cosines) <= 1.5 * radius + _SLACK
    replica_mask = np.stack([near_boundary, near_ball], axis=2).reshape(len(units), -1)
    return 2 * nearest + in_ball, replica_mask & ~in_ball[:, None]


def _compute_tile_edges(
    batches: Iterator[pa.RecordBatch], threshold: float, kind: np.dtype
) -> Iterator[list]:
    for tile in iter_group_batches(batches, *TILE_KEYS):
        cell, low_block, high_block = (tile[key][0].as_py() for key in TILE_KEYS)
        nodes, copies, home_cells, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "home", "block")
        )
        replica_rows = (
            pc.list_parent_indices(tile["visits"]).to_numpy().astype(np.int64)
        )
        # Already sorted, because each vector lists its cells in ascending order.
        replica_keys = (
            replica_rows * _CELLS_PER_DIMENSION + tile["visits"].flatten().to_numpy()
        )
        degrees = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        join_sides = np.flatnonzero(blocks == low_block), np.flatnonzero(
            blocks == high_block
        )
        matrix = np.frombuffer(
            b"".join(tile["vector"].to_numpy(zero_copy_only=False)), kind
        ).reshape(len(tile), -1)
        for left, right in _find_similar_pairs(
            _rescale_vectors(matrix), *join_sides, threshold
        ):
            should_count = (
                left < right if low_block == high_block else np.ones(len(left), bool)
            )
            # A pair replicated to each other's cells is found twice. Count it only in the cell with the lower ID.
            in_lower_cell = home_cells[right] < cell
            reverse_keys = (
                left[in_lower_cell] * _CELLS_PER_DIMENSION
                + home_cells[right[in_lower_cell]]
            )
            should_count[in_lower_cell] = replica_keys.searchsorted(
                reverse_keys
            ) == replica_keys.searchsorted(reverse_keys, "right")
            left = left[should_count]
            right = right[should_count]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            union_sets(roots, left, right)
        has_edges = degrees > 0
        yield [nodes[has_edges], degrees[has_edges], nodes[roots[has_edges]]]


def _find_similar_pairs(
    matrix: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of matching row index pairs. Pairs near the threshold are rechecked with the direct cosine formula."""
    units = _l2_normalize(matrix)
    squared_norms = (matrix * matrix).sum(axis=1)
    for left_candidates, right_candidates in _find_candidate_blocks(
        units, left_indices, right_indices, threshold
    ):
        cosines = (units[left_candidates] @ units[right_candidates].T).ravel()
        pair_indices = np.flatnonzero(cosines >= threshold - _SLACK)
        rows, columns = np.divmod(pair_indices, len(right_candidates))
        left = left_candidates[rows]
        right = right_candidates[columns]
        is_match = cosines[pair_indices] >= threshold + _SLACK
        borderline = np.flatnonzero(~is_match)
        for chunk in slice_by_size(
            np.full(len(borderline), matrix.shape[1]), _MATRIX_ENTRIES
        ):
            a = left[borderline[chunk]]
            b = right[borderline[chunk]]
            is_match[borderline[chunk]] = (matrix[a] * matrix[b]).sum(axis=1) / np.sqrt(
                squared_norms[a] * squared_norms[b]
            ) >= threshold
        if is_match.any():
            yield left[is_match], right[is_match]


def _find_candidate_blocks(
    units: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small blocks of left and right row indices, with every matching pair in exactly one block.

    Replacing the trailing components of two vectors with their norm never increases their distance. These
    reduced vectors are multiplied in float32 as a prefilter, with a tolerance for worst-case rounding error.
    """
    prefix_dims = units.shape[1] // 3
    reduced = np.column_stack(
        [units[:, :prefix_dims], np.linalg.norm(units[:, prefix_dims:], axis=1)]
    ).astype(np.float32)
    min_similarity = threshold - _SLACK - (prefix_dims + 3) * np.finfo(np.float32).eps

    def split_into_chunks(indices: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            (chunk, reduced[chunk])
            for chunk in np.split(
                indices, range(_MATRIX_SIDE, len(indices), _MATRIX_SIDE)
            )
        ]

    for (left_chunk, left), (right_chunk, right) in product(
        split_into_chunks(left_indices), split_into_chunks(right_indices)
    ):
        if (is_candidate := left @ right.T >= min_similarity).any():
            yield left_chunk[is_candidate.any(axis=1)], right_chunk[
                is_candidate.any(axis=0)
            ]
