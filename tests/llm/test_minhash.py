import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    documents,
    generate_long_text,
    with_conflicting_columns,
    words,
)
from tillbook.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillbook.llm.shingles import (
    CirculantMinHash,
    band_count,
    cluster_by_jaccard,
    shingle_sets,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force(texts, threshold_pct):
    doc_shingles = list(map(shingles, texts))
    pairs = combinations(enumerate(doc_shingles), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    roots = reference_connected_components(range(len(doc_shingles)), edges)
    return [
        (node, len(doc_shingles[node]), root, node == root, 1)
        for node, root in roots.items()
    ]


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for pos in rng.sample(range(len(edited)), n_edits):
        edited[pos] = f"edit{rng.randrange(10**6)}"
    return edited


def generate_corpus(seed):
    """Generate near-threshold variants, a chain of edits, exact duplicates, and texts sharing only a prefix."""
    rng = random.Random(seed)
    base = words(rng, 160)
    prefix = words(rng, 70)
    edit_chain = [words(rng, 90)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    shared_prefix_texts = [prefix + words(rng, rng.randint(4, 25)) for _ in range(70)]
    texts = [
        *(
            apply_random_edits(rng, base, rng.choice([1, 2, 2, 3, 3, 5]))
            for _ in range(90)
        ),
        *edit_chain,
        *shared_prefix_texts,
        *(text[:-1] for text in shared_prefix_texts[:15]),
        *[words(rng, 30)] * 60,
        *(words(rng, rng.randint(1, 50)) for _ in range(40)),
    ]
    return rng.sample(list(map(" ".join, texts)), len(texts))


def test_signature_holds_minimum_for_each_circular_shift_of_permutation():
    hasher = CirculantMinHash(bands=4)
    universe_size = len(hasher.circular)
    assert all(
        np.array_equal(np.sort(perm), np.arange(universe_size))
        for perm in (hasher.initial, hasher.circular)
    )
    for members in (
        np.arange(3000) * 7,
        np.flatnonzero(hasher.initial == universe_size - 1),
    ):
        expected = [
            np.roll(hasher.circular, -shift)[hasher.initial[members]].min()
            for shift in range(20)
        ]
        assert hasher.signature(members.astype(np.uint64)).tolist() == expected


def test_pairs_at_threshold_have_expected_band_collision_rate():
    hasher = CirculantMinHash(band_count(0.8, 1e-6))
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**64, (2000, 100), np.uint64)
    collisions = hasher.buckets(list(unions[:, 10:])) == hasher.buckets(
        list(unions[:, :90])
    )
    assert collisions.any(axis=1).all() and collisions.mean() == pytest.approx(
        0.8**5, abs=0.01
    )


def test_jaccard_threshold_is_inclusive():
    texts = [
        " ".join(f"w{i}" for i in range(n_shingles + 4)) for n_shingles in (100, 85, 84)
    ]
    base, at_threshold, below_threshold = shingle_sets(pa.array(texts), 5)
    assert cluster_by_jaccard([base, at_threshold], Fraction(85, 100)).tolist() == [
        0,
        0,
    ]
    assert cluster_by_jaccard([base, below_threshold], Fraction(85, 100)).tolist() == [
        0,
        1,
    ]


@pytest.mark.parametrize(("percent", "block_documents"), [(80, 256), (85, 6)])
def test_near_duplicates_match_brute_force(
    spark, as_if_large, percent, block_documents
):
    texts = generate_corpus(percent)
    clusters_df = find_near_duplicates(
        documents(spark, texts),
        SimilarityConfig(percent / 100, block_documents=block_documents),
    )
    assert_same_rows(rows(clusters_df), brute_force(texts, percent))


def test_handles_edge_case_texts(spark):
    long_text = generate_long_text()
    texts = [*EDGE_CASE_TEXTS * 2, "Two\tWORDS", "two words", "words two", "É", "é"]
    texts += [long_text, long_text[900:], long_text[: len(long_text) // 2]]
    docs = with_conflicting_columns(
        documents(spark, texts), "node", "component", "kept", "fingerprint", "text_hash"
    )
    assert_same_rows(rows(find_near_duplicates(docs)), brute_force(texts, 80))


def test_drop_near_duplicates_handles_duplicate_and_null_ids(spark):
    texts = ["a", "a", "A", "b", "c", "a", "a", None, None]
    ids = [1, 1, 2, 3, 3, None, None, 4, 5]
    docs = with_conflicting_columns(documents(spark, texts, ids), "kept", "row")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        rows(deduped_df, "doc_id", "kept"),
        [(doc_id, "clash") for doc_id in (1, 3, None, None, 4, 5)],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
