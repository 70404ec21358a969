"""Word shingling, circulant MinHash signatures and exact Jaccard clustering."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.arrays import (
    mix64,
    run_starts,
    span_hashes,
    union_sets,
    utf8_bytes,
    window_hashes,
    find_word_spans,
)

BAND_ROWS = 5

_UNIVERSE_SIZE = 1 << 20
_SHINGLES_PER_BATCH = 1024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words yields
    one shingle, or none if it has no words.
    """
    data = utf8_bytes(pc.ascii_lower(texts))
    words = find_word_spans(data)
    word_counts = np.diff(words.bounds)
    padded_hashes = np.insert(
        span_hashes(data.values, words), np.repeat(words.bounds[1:], width - 1), 0
    )
    shingle_hashes = window_hashes(padded_hashes, width)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingle_hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_shingles]


def band_count(threshold: float, miss_probability: float) -> int:
    """Return the LSH band count that limits the false negative rate at ``threshold`` to ``miss_probability``."""
    return (
        math.ceil(math.log(miss_probability) / math.log1p(-(threshold**BAND_ROWS)))
        if threshold < 1
        else 1
    )


class CirculantMinHash:
    """Computes MinHash signatures from only two permutations (Li and Li, "C-MinHash", 2022).

    The first permutation removes any structure in a set. Signature element ``k`` is the set's minimum under
    the second, circularly shifted by ``k``. A shingle's values for all elements are therefore contiguous in
    one lookup table and are copied rather than computed. Shingles are hashed into `_UNIVERSE_SIZE` values.
    Similarity is overestimated for sets that cover much of that range, which only adds candidate pairs.
    """

    def __init__(self, bands: int):
        universe = np.arange(_UNIVERSE_SIZE, dtype=np.uint64)
        self.initial, self.circular = (
            np.argsort(mix64(universe, seed)).astype(np.int32) for seed in (1, 2)
        )
        num_hashes = bands * BAND_ROWS
        self._shifted = sliding_window_view(
            np.append(self.circular, self.circular[: num_hashes - 1]), num_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        indices = self.initial[shingles.view(np.int64) & (_UNIVERSE_SIZE - 1)]
        min_hashes = np.full(self._shifted.shape[1], _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(indices), _SHINGLES_PER_BATCH):
            np.minimum(
                min_hashes,
                self._shifted[indices[start : start + _SHINGLES_PER_BATCH]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return LSH bucket hashes, one row per set and one column per band. Bands do not share buckets."""
        signatures = np.stack([self.signature(shingles) for shingles in sets]).astype(
            np.uint64
        )
        salted_hashes = mix64(signatures, np.arange(signatures.shape[1]))
        return (
            salted_hashes.reshape(len(sets), -1, BAND_ROWS).sum(axis=2).view(np.int64)
        )


def cluster_by_jaccard(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component. Intended for a few hundred sets.

    Two sets are connected if their exact Jaccard similarity is at least ``threshold``. Intersection sizes
    come from multiplying the incidence matrix of shared shingles by its transpose.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_first = run_starts(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    split_indices = np.flatnonzero(run_starts(columns // _SHINGLES_PER_BATCH))[1:]
    for batch_rows, batch_columns in zip(
        np.split(rows, split_indices),
        np.split(columns % _SHINGLES_PER_BATCH, split_indices),
    ):
        incidence = np.zeros((len(sets), batch_columns.max(initial=0) + 1), np.float32)
        incidence[batch_rows, batch_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)

    unions = sizes[:, None] + sizes - intersections
    roots = np.arange(len(sets))
    union_sets(
        roots,
        *np.nonzero(
            (intersections > 0)
            & (intersections * threshold.denominator >= unions * threshold.numerator)
        )
    )
    return roots
