"""Texts as templates: their words, with typed placeholders in the slots of numbers, names and units."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    CHAR_CLASS_BY_CODE_UNIT,
    DIGIT,
    IDEOGRAPH,
    LOWER,
    UPPER,
    RaggedArray,
    Spans,
    sizes_to_bounds,
    mix64,
    find_runs,
    span_hashes,
    utf16_units,
    window_hashes,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# Bitmask for the slot kind, which is stored in the low bits of the slot's hash.
KIND_BITS = 3

# Numbers that are spelled out.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, currency, etc. Only tagged as units when they follow a number.
_UNIT_WORDS = """
    mm cm m km millimeters centimeters meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms s second seconds min minute minutes h hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen usd eur gbp
    percent degree degrees mph kph kb mb gb watt watts volt volts
"""

# Words that are capitalised because they start a sentence. Never tagged as names.
_SENTENCE_STARTERS = """
    a after an and at before but calculate each every find for he her his how i if in it on one she so the their
    then there they this to we what when where which while who why you
"""

_LOWER_CASE = np.array(
    [ord(chr(unit).lower()[0]) for unit in range(1 << 16)], np.uint16
)

# Letters of either case form one run, as do digits. Everything else except ideographs is a separator.
_RUN_KIND = np.where(
    CHAR_CLASS_BY_CODE_UNIT == IDEOGRAPH,
    IDEOGRAPH,
    np.minimum(CHAR_CLASS_BY_CODE_UNIT, LOWER),
) * (CHAR_CLASS_BY_CODE_UNIT >= DIGIT)

_PLACEHOLDERS = mix64(np.arange(UNIT + 1, dtype=np.uint64), 1)


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts. The tokens of text ``i`` start at index ``bounds[i]``.

    Token ``j`` covers word indices ``words[j]`` to ``words[j + 1]`` (exclusive) and has hash ``values[j]``.
    """

    values: np.ndarray
    kinds: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    def windows(self, width: int) -> np.ndarray:
        """Hash each window of ``width`` tokens, hashing slots by kind only. Windows may cross text boundaries."""
        return window_hashes(
            np.where(
                self.kinds == LITERAL, self.values, _PLACEHOLDERS.take(self.kinds)
            ),
            width,
        )

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def slots(self, positions: np.ndarray, width: int) -> RaggedArray:
        """Return the slot values of the windows starting at ``positions``."""
        window_indices = positions[:, None] + np.arange(width)
        is_slot = self.kinds[window_indices] != LITERAL
        slot_indices = window_indices[is_slot]
        values = (
            self.values[slot_indices].view(np.int64) & ~KIND_BITS
            | self.kinds[slot_indices]
        )
        return RaggedArray(values, sizes_to_bounds(is_slot.sum(axis=1)))


def extract_templates(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the literal tokens and template tokens of ``texts``. Both ignore case, punctuation and whitespace.

    Capitalised words are treated as names. Adjacent slots of the same kind (``Mary Jane``, ``3.5``) are merged.
    """
    code_units = utf16_units(texts)
    words, hashes = _tokenize_words(code_units)
    first_class, last_class = (
        CHAR_CLASS_BY_CODE_UNIT.take(code_units.values.take(positions))
        for positions in (words.starts, words.ends - 1)
    )

    kinds = np.zeros(len(hashes), np.uint8)
    capitalised = np.flatnonzero((first_class == UPPER) & (last_class == LOWER))
    kinds[capitalised[~np.isin(hashes[capitalised], _OPENER_HASHES)]] = NAME
    kinds[(first_class == DIGIT) | np.isin(hashes, _NUMBER_HASHES)] = NUMBER
    unit_candidates = np.setdiff1d(np.flatnonzero(kinds == NUMBER) + 1, words.bounds)
    kinds[unit_candidates[np.isin(hashes[unit_candidates], _UNIT_HASHES)]] = UNIT

    is_continuation = np.zeros(len(hashes) + 1, bool)
    is_continuation[1:-1] = (
        (kinds[1:] != LITERAL)
        & (kinds[1:] == kinds[:-1])
        & (words.starts[1:] - words.ends[:-1] == 1)
    )
    is_continuation[words.bounds] = False
    token_starts = np.flatnonzero(~is_continuation)
    continuations = np.flatnonzero(is_continuation)
    token_hashes = hashes[token_starts[:-1]]
    slot_indices = np.searchsorted(token_starts, continuations) - 1
    np.add.at(
        token_hashes,
        slot_indices,
        mix64(hashes[continuations], continuations - token_starts[slot_indices]),
    )

    literal_tokens = Tokens(
        hashes, np.zeros_like(kinds), np.arange(len(hashes) + 1), words.bounds
    )
    return literal_tokens, Tokens(
        token_hashes,
        kinds[token_starts[:-1]],
        token_starts,
        np.searchsorted(token_starts, words.bounds),
    )


def _tokenize_words(code_units: RaggedArray) -> tuple[Spans, np.ndarray]:
    """Return the spans and case-insensitive hashes of letter runs, digit runs and single ideographs."""
    codes = code_units.values.astype(np.intp)
    kinds = _RUN_KIND.take(codes)
    odd_index_kinds = kinds[1::2]
    odd_index_kinds[odd_index_kinds == IDEOGRAPH] += 1
    words = find_runs(kinds, code_units.bounds)
    return words, span_hashes(_LOWER_CASE.take(codes), words)


_NUMBER_HASHES, _UNIT_HASHES, _OPENER_HASHES = (
    _tokenize_words(utf16_units(pa.array([word_list])))[1]
    for word_list in (_NUMBER_WORDS, _UNIT_WORDS, _SENTENCE_STARTERS)
)
