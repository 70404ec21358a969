"""Language-agnostic line features for the quality model, covering text shape and repetition."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    CHARACTER_CLASSES,
    CHAR_CLASS_BY_CODE_UNIT,
    DIGIT,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    mix64,
    row_indices,
    run_starts,
    find_runs,
    span_hashes,
    utf16_units,
    window_hashes,
)

_PHRASE_WORDS = 3


@dataclass(frozen=True)
class Lines:
    """Base features (``measures``) for a batch of texts, one row per line. Text ``i`` starts at line ``bounds[i]``."""

    measures: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def features(self, rows: slice = slice(None)) -> np.ndarray:
        """Build features from the current, previous and next lines. A missing neighbour defaults to the current line."""
        line_idx = np.arange(*rows.indices(len(self.lengths)))
        text_idx = np.searchsorted(self.bounds, line_idx, side="right") - 1
        prev_idx = np.maximum(line_idx - 1, self.bounds[text_idx])
        next_idx = np.minimum(line_idx + 1, self.bounds[text_idx + 1] - 1)
        base_features = np.hstack(
            [self.measures[line_idx], self.measures[prev_idx], self.measures[next_idx]]
        )
        return np.column_stack(
            [
                base_features,
                np.sqrt(base_features),
                line_idx == prev_idx,
                line_idx == next_idx,
            ]
        )


def extract_line_features(texts: pa.Array) -> Lines:
    """Split on line feeds and compute base features. Empty text is one empty line; lengths include the terminator."""
    units = utf16_units(texts)
    codes = np.insert(units.values, units.bounds[1:], ord("\n"))
    line_bounds = np.append(0, np.flatnonzero(codes == ord("\n")) + 1)
    text_bounds = np.searchsorted(line_bounds, units.bounds + np.arange(len(texts) + 1))
    lengths = np.diff(line_bounds)
    line_to_text = row_indices(text_bounds)

    classes = CHAR_CLASS_BY_CODE_UNIT.take(codes)
    bins = (
        np.repeat(np.arange(len(lengths)) * len(CHARACTER_CLASSES), lengths) + classes
    )
    class_counts = np.bincount(
        bins, minlength=len(lengths) * len(CHARACTER_CLASSES)
    ).reshape(len(lengths), -1)

    words = find_runs(classes != SPACE, line_bounds)
    word_hashes = span_hashes(codes, words)
    word_to_line = row_indices(words.bounds)
    word_counts = np.diff(words.bounds)
    inv_word_counts = 1 / np.maximum(word_counts, 1)
    first_char_class = np.append(classes[words.starts], SPACE)[words.bounds[:-1]]
    last_char_class = np.append(SPACE, classes[words.ends - 1])[words.bounds[1:]]
    phrase_hashes = window_hashes(word_hashes, _PHRASE_WORDS)
    phrase_to_line = word_to_line[: len(phrase_hashes)]
    within_line = phrase_to_line == word_to_line[_PHRASE_WORDS - 1 :]
    phrase_hashes = phrase_hashes[within_line]
    phrase_to_line = phrase_to_line[within_line]

    base_features = [
        *(
            class_counts[:, char_class] / lengths
            for char_class in (SPACE, PUNCTUATION, SYMBOL, DIGIT, UPPER)
        ),
        np.log(lengths),
        np.log1p(units.sizes)[line_to_text],
        np.log1p((lengths - class_counts[:, SPACE]) * inv_word_counts),
        (word_counts > 0) & (first_char_class == UPPER),
        (word_counts > 0) & (last_char_class == PUNCTUATION),
        _count_repeats(mix64(word_hashes, word_to_line), word_to_line, len(lengths))
        * inv_word_counts,
        _count_repeats(
            mix64(phrase_hashes, line_to_text[phrase_to_line]),
            phrase_to_line,
            len(lengths),
        )
        * inv_word_counts,
    ]
    return Lines(
        np.stack(base_features, axis=1, dtype=np.float32), lengths, text_bounds
    )


def _count_repeats(
    hashes: np.ndarray, line_idx: np.ndarray, line_count: int
) -> np.ndarray:
    """Count previously seen hashes per line. The line index is packed into the low bits of the sort key."""
    bits = line_count.bit_length()
    sorted_keys = np.sort(hashes.view(np.int64) << bits | line_idx)
    return np.bincount(
        sorted_keys[~run_starts(sorted_keys >> bits)] & ((1 << bits) - 1),
        minlength=line_count,
    )
