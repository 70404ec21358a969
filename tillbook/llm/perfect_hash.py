"""Minimal perfect hashing using the hash-and-displace algorithm.

Keys are hashed into buckets of about two keys each. Each bucket stores one integer, its pilot, that maps its
keys to unique slots, so ``n`` keys fill exactly ``n`` slots at 16 bits per key (Belazzougui, Botelho and
Dietzfelbinger, "Hash, displace, and compress", 2009).
"""

from itertools import count

import numpy as np

from tillbook.llm.arrays import mix64

PILOT_TYPE = np.dtype("<i4")


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Hash keys to 64-bit fingerprints. These are collision-free, so stored ones support exact membership tests."""
    return mix64(np.asarray(keys, np.int64).view(np.uint64))


def bucket_count(n_slots: int) -> int:
    return n_slots // 2 + 1


def compute_buckets(fingerprints: np.ndarray, n_slots: int) -> np.ndarray:
    return (fingerprints % bucket_count(n_slots)).view(np.int64)


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return each key's slot from its bucket's pilot: a hash seed or, if negative, the slot's bitwise complement."""
    return np.where(
        pilots < 0, ~pilots, _displace(fingerprints, np.maximum(pilots, 0), n_slots)
    )


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket. Large buckets are placed first, while most slots are still free."""
    n_slots = len(fingerprints)
    if len(np.unique(fingerprints)) < n_slots:
        raise ValueError("The keys must be distinct")
    buckets = compute_buckets(fingerprints, n_slots)
    sort_idx = np.argsort(buckets)
    sizes = np.bincount(buckets)[buckets[sort_idx]]
    pilots = np.zeros(bucket_count(n_slots), PILOT_TYPE)
    occupied = np.zeros(n_slots, bool)
    slot_owners = np.empty(n_slots, np.int64)
    for size in range(sizes.max(initial=0), 1, -1):
        pending = sort_idx[sizes == size].reshape(-1, size)
        seeds = count()
        while len(pending):
            seed = next(seeds)
            candidate_slots = _displace(fingerprints[pending], seed, n_slots)
            slot_owners[candidate_slots] = pending
            placed = (
                (slot_owners[candidate_slots] == pending) & ~occupied[candidate_slots]
            ).all(axis=1)
            occupied[candidate_slots[placed]] = True
            pilots[buckets[pending[placed, 0]]] = seed
            pending = pending[~placed]
    pilots[buckets[sort_idx[sizes == 1]]] = ~np.flatnonzero(~occupied)
    return pilots


def _displace(
    fingerprints: np.ndarray, seeds: np.ndarray | int, n_slots: int
) -> np.ndarray:
    return (mix64(fingerprints, seeds) % n_slots).view(np.int64)
