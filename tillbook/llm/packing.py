"""Pack documents into training sequences using sum-of-squares bin packing.

A histogram tracks the number of open windows (bins) at each fill level. Each document is placed at the
level that minimises the sum of squared counts, which keeps a range of gap sizes available for later
documents (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006). Documents are packed
within each partition as they are tokenised, so no shuffle is needed.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import (
    SLICE_BYTES,
    WorkerLocal,
    map_batches,
    iter_text_slices,
    sanitized_text,
)
from tillbook.llm.tokens import ID_TYPE, Vocabulary

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_MAX_OPEN_TOKENS = 1 << 24
_SEQUENCE_BITS = 32


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Online bin packer that tracks the open windows for a stream of pieces. Each window is a list of pieces."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open_tokens = 0
        self.counts = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level that minimises the sum of squares, taking the fullest on ties. 0 means a new window."""
        source_counts = self.counts[: self.capacity - length + 1]
        target_counts = self.counts[length:]
        delta = 2 * (target_counts - source_counts) + 2
        # Empty and full windows are not counted.
        delta[0] -= 1
        delta[-1] -= 1
        delta[1:][source_counts[1:] == 0] = np.iinfo(delta.dtype).max
        return len(delta) - 1 - int(delta[::-1].argmin())

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece of at most ``capacity`` tokens, and yield its window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._windows[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        level += len(piece.ids)
        self.open_tokens += len(piece.ids)
        if level < self.capacity:
            self._windows[level].append(window)
            self.counts[level] += 1
        else:
            self.open_tokens -= level
            yield window

    def close(self, min_gap: int | None) -> Iterator[list[Piece]]:
        """Flush all open windows, first filling gaps of at least ``min_gap`` tokens from the emptiest windows."""
        windows = deque(
            window
            for level in sorted(self._windows)
            for window in self._windows.pop(level)
        )
        self.counts[:] = self.open_tokens = 0
        while windows:
            window = windows.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while windows and min_gap and gap >= min_gap:
                head, remainder = windows[0].pop().cut(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    windows[0].append(remainder)
                elif not windows[0]:
                    windows.popleft()
            yield window


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    min_gap: int | None = 16,
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``,
    ``sequence_id`` (unique, not consecutive), ``offset`` within the sequence, and the ``ids`` as little-endian
    32-bit integers. Every token belongs to exactly one piece.

    A document longer than ``capacity`` is split into full sequences, and its remainder is packed like a short
    document. At the end of a partition, or when open windows reach `_MAX_OPEN_TOKENS` tokens, documents in the
    emptiest windows are split to fill gaps of at least ``min_gap`` tokens in the others. Pass None to disable this.

    A null or empty text produces only the end token. Every row is packed, even if its id is null or duplicated.
    Other columns are ignored, and empty input produces no pieces. Documents are sorted by id within each
    partition, so packing is deterministic across task retries.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id")
    sorted_docs = docs.select("doc_id", sanitized_text()).sortWithinPartitions(
        "doc_id", "text"
    )
    pack = partial(
        _pack_batches,
        encoders=vocabulary.encoders(docs.sparkSession),
        capacity=capacity,
        min_gap=min_gap,
    )
    return map_batches(sorted_docs, pack, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``n_tokens``, the ``offsets`` and ``doc_ids`` of its pieces, and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which can be batched without padding.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.rpad(
            ids,
            padded_length * ID_TYPE.itemsize,
            F.lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    encoders: WorkerLocal,
    capacity: int,
    min_gap: int | None,
) -> Iterator[list]:
    first_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    windows = enumerate(
        _fill_windows(batches, encoders, capacity, min_gap), first_sequence_id
    )
    for window_batch in batched(
        windows, SLICE_BYTES // (capacity * ID_TYPE.itemsize) + 1
    ):
        rows = []
        for sequence_id, window in window_batch:
            offset = 0
            for doc_id, doc_tokens, start, ids in window:
                rows.append(
                    (
                        doc_id,
                        start,
                        len(ids),
                        doc_tokens,
                        sequence_id,
                        offset,
                        ids.tobytes(),
                    )
                )
                offset += len(ids)
        yield list(zip(*rows))


def _fill_windows(
    batches: Iterator[pa.RecordBatch],
    encoders: WorkerLocal,
    capacity: int,
    min_gap: int | None,
) -> Iterator[list[Piece]]:
    packer = SumOfSquaresPacker(capacity)
    for batch in iter_text_slices(batches):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoders.value.encode(batch["text"])
        ):
            for start in range(0, len(ids), capacity):
                # Copy so that a buffered piece does not keep the whole batch's token array in memory.
                yield from packer.place(
                    Piece(doc_id, len(ids), start, ids[start : start + capacity].copy())
                )
            if packer.open_tokens >= _MAX_OPEN_TOKENS:
                yield from packer.close(min_gap)
    yield from packer.close(min_gap)
