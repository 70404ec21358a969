import numpy as np
import pytest

from tests.helpers import assert_same_rows, results_of, rows
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tillbook.llm import vector_dedup
from tillbook.llm.vector_dedup import find_vector_duplicates


def create_vectors_df(spark, records, kind="float"):
    return spark.createDataFrame(records, f"vec_id long, embedding array<{kind}>")


def brute_force(matrix, threshold):
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = reference_connected_components(
        range(len(matrix)), zip(*adjacency.nonzero(), strict=True)
    )
    return [
        (node, int(adjacency[node].sum()), root, node == root)
        for node, root in components.items()
    ]


@pytest.mark.parametrize(
    ("dimension", "threshold"), [(3, 0.995), (6, 0.95), (64, 0.95), (5, 0.4)]
)
def test_edges_across_cells_and_tiles_are_counted_once(
    spark, as_if_large, dimension, threshold
):
    rng = np.random.default_rng(dimension)
    base_vectors = rng.normal(size=(500, dimension))
    noise_scales = rng.choice([0, 0.02, 0.15, 0.25], size=(400, 1))
    near_duplicates = base_vectors[
        rng.choice([0, 0, 0, 1, 2], 400)
    ] + noise_scales * rng.normal(size=(400, dimension))
    matrix = rng.permutation(
        np.vstack([base_vectors, near_duplicates]) * rng.uniform(0.1, 9, (900, 1))
    ).astype(np.float32)

    result = find_vector_duplicates(
        create_vectors_df(spark, list(enumerate(matrix.tolist()))),
        threshold,
        block_rows=40,
    )
    assert_same_rows(rows(result), brute_force(matrix, threshold))


def test_identical_vectors_are_deduplicated_before_comparison_but_still_counted(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    distinct_vectors = rng.normal(size=(150, 4)).astype(np.float32)
    matrix = distinct_vectors[
        rng.permutation([*[0] * 300, *rng.integers(150, size=600)])
    ]

    with results_of(vector_dedup, "deal_tiles") as tiled_dfs:
        result = find_vector_duplicates(
            create_vectors_df(spark, list(enumerate(matrix.tolist()))), block_rows=40
        )
    assert_same_rows(rows(result), brute_force(matrix, 0.95))
    assert tiled_dfs[0].select("node").distinct().count() <= len(distinct_vectors)


def test_dense_cluster_among_noisy_neighbours_skips_most_comparisons(spark):
    rng = np.random.default_rng(2)
    noise_scales = np.repeat([0.1, 0.4], [300, 600])[:, None]
    matrix = (np.ones(64) + noise_scales * rng.normal(size=(900, 64))).astype(
        np.float32
    )

    with results_of(vector_dedup, "_certain_links") as guaranteed_edge_dfs:
        result = find_vector_duplicates(
            create_vectors_df(spark, list(enumerate(matrix.tolist())))
        )
    assert_same_rows(rows(result), brute_force(matrix, 0.95))
    assert guaranteed_edge_dfs[0].count() >= 290


@pytest.mark.parametrize("dimension", [1, 2, 3, 64, 1536])
def test_float32_prefilter_keeps_pairs_at_threshold(dimension):
    rng = np.random.default_rng(dimension)
    left_idx = np.arange(600)
    right_idx = np.arange(600, 1200)
    unit_vectors = np.tile(rng.normal(size=(600, dimension)), (2, 1))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    candidates = vector_dedup._find_candidate_blocks(
        unit_vectors, left_idx, right_idx, threshold=1.0
    )
    assert sorted(
        np.concatenate(
            [np.intersect1d(left, right - 600) for left, right in candidates]
        )
    ) == list(left_idx)


def test_cosine_similarity_threshold_is_inclusive_and_exact(spark):
    records = [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [3.0, -4.000000001])]
    result = find_vector_duplicates(create_vectors_df(spark, records, "double"), 0.6)
    assert sorted(rows(result)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    records = [
        *enumerate(invalid_vectors, 10),
        (1, [1e-200, 1e-200]),
        (2, [1e200, 1e200]),
        (2, [1e200, 1e200]),
        (2, None),
        (3, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    result = find_vector_duplicates(
        with_conflicting_columns(
            create_vectors_df(spark, records, "double"),
            "node",
            "n_links",
            "component",
            "kept",
        )
    )
    singletons = [(node, 0, node, True) for node in (3, None, *range(10, 22))]
    assert_same_rows(
        rows(result), [(1, 1, 1, True), *[(2, 1, 1, False)] * 3, *singletons]
    )


def test_handles_empty_input(spark):
    assert find_vector_duplicates(create_vectors_df(spark, [])).count() == 0
