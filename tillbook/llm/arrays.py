"""NumPy helpers for the work inside a task: texts as flat arrays, spans in them, and 64-bit hashes."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE, PUNCTUATION, SYMBOL, DIGIT, LOWER, UPPER, CASELESS, IDEOGRAPH = (
    CHARACTER_CLASSES
) = range(8)

# The marks of running prose. Every other character that is no letter, digit or space is a symbol.
_PROSE_PUNCTUATION = ".,;:!?'\"()-‘’“”«»–—…¿¡、。，！？"

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        caseless = (
            IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else CASELESS
        )
        return {"Ll": LOWER, "Lu": UPPER, "Lt": UPPER}.get(category, caseless)
    if category == "Nd":
        return DIGIT
    return (
        SPACE
        if character.isspace()
        else PUNCTUATION if character in _PROSE_PUNCTUATION else SYMBOL
    )


CHAR_CLASS_BY_CODE_UNIT = np.array(
    [_character_class(chr(unit)) for unit in range(1 << 16)], np.uint8
)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of any length, end to end: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self):
        bounds = self.bounds.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sums(self) -> np.ndarray:
        """The sum of each row; 0 for an empty one."""
        totals = np.zeros(len(self), self.values.dtype)
        filled = self.sizes > 0
        totals[filled] = np.add.reduceat(self.values, self.bounds[:-1][filled])
        return totals

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def as_binary(self) -> pa.Array:
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.values)],
        )


@dataclass(frozen=True)
class Spans:
    """Stretches of a `Ragged`, such as words. Those of row ``i`` are numbered from ``bounds[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def sizes_to_bounds(sizes) -> np.ndarray:
    """Where rows of the given sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of every value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, end to end."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Mark each value that differs from the one before it, and the first."""
    marks = np.ones(len(values), bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of texts without nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def utf16_units(texts: pa.Array) -> RaggedArray:
    """The 16-bit code units of texts without nulls, by which `CLASS_OF_UNIT` is indexed."""
    encoded = [text.encode("utf-16-le") for text in texts.to_pylist()]
    return RaggedArray(
        np.frombuffer(b"".join(encoded), "<u2"),
        sizes_to_bounds([len(each) // 2 for each in encoded]),
    )


def find_runs(
    kinds: np.ndarray, bounds: np.ndarray, cuts: np.ndarray | None = None
) -> Spans:
    """The longest stretches of one kind other than 0 that stay within a row and cross none of the ``cuts``."""
    edges = np.append(run_starts(kinds), True)
    edges[bounds] = True
    if cuts is not None:
        edges[cuts] = True
    inside = kinds != 0
    starts = np.flatnonzero(edges[:-1] & inside)
    return Spans(
        starts, np.flatnonzero(edges[1:] & inside) + 1, np.searchsorted(starts, bounds)
    )


def find_word_spans(texts: RaggedArray, cuts: np.ndarray | None = None) -> Spans:
    """The stretches between ASCII white space, and between any further ``cuts``."""
    codes = texts.values
    return find_runs(
        (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)), texts.bounds, cuts
    )


def pack_uint64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start as one number. Different stretches of UTF-8 give different numbers."""
    inverted = np.zeros(len(data) + 16, np.uint8)
    np.invert(data, out=inverted[: len(data)])
    overlapping = np.ndarray(len(data) + 9, "<u8", inverted, strides=(1,))
    return overlapping[starts] & _LOW_BYTE_MASKS.take(ends - starts, mode="clip")


def mix64(numbers: np.ndarray, seed: np.ndarray | int = 0) -> np.ndarray:
    """Scramble unsigned 64-bit numbers. For a given seed, different numbers stay different."""
    mixed = numbers + (np.array(seed, np.uint64, ndmin=1) + 1) * _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def span_hashes(codes: np.ndarray, spans: Spans) -> np.ndarray:
    """A hash of the whole content of each span."""
    data = codes.view(np.uint8)
    starts = spans.starts * codes.itemsize
    ends = spans.ends * codes.itemsize
    hashes = mix64(pack_uint64(data, starts, ends))
    long = np.flatnonzero(ends - starts > 8)
    further = (ends[long] - starts[long] - 1) // 8
    place = concat_ranges(1, further)
    span = np.repeat(long, further)
    pieces = mix64(pack_uint64(data, starts[span] + 8 * place, ends[span]))
    hashes[long] += RaggedArray(mix64(pieces, place), sizes_to_bounds(further)).sums()
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive hashes, by the place of the first."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count].copy()
    for step in range(1, width):
        windows *= _GOLDEN
        windows += hashes[step : step + count]
    return mix64(windows)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of ``left`` and ``right`` pairwise. ``roots`` holds the smallest member of each one's set."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(onward := roots[roots], roots):
            roots[:] = onward
