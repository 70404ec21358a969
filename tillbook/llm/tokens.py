"""Encode text as token IDs using a ``tokenizers`` vocabulary file."""

import os
import unicodedata
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    RaggedArray,
    Spans,
    sizes_to_bounds,
    pack_uint64,
    mix64,
    concat_ranges,
    utf8_bytes,
    find_word_spans,
)
from tillbook.llm.tasks import WorkerLocal

# The dtype used to serialize token IDs in binary columns.
ID_TYPE = np.dtype("<u4")

_CACHE_SLOT_BITS = 21
_CACHED_WORD_BYTES = 16
_CACHED_IDS = 1 << 23
_LOWER_CASE_BIT = 0x20

# Lowercase Latin, Greek and Cyrillic letters. They never combine, so each can be normalized independently.
_SMALL_LETTERS = frozenset(
    letter for letter in map(chr, range(0x500)) if unicodedata.category(letter) == "Ll"
)

# Used to check that encoding the words from `_extract_normalized_words` matches encoding the full text.
_PROBE = " It's 12\t3, \u0301a\r\n\n(b) . ΑΣ\x0bc\x0c  Quick, unheardof U.S.A., e.g.x done.'s Été... THE End, d "


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer JSON file and its end-of-document token ID. The file is only needed on the driver."""

    path: str
    end_id: int

    def id_type(self) -> np.dtype:
        """Return uint16 if every token ID fits in it, otherwise uint32."""
        max_id = max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())
        return np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE

    def encoders(self, spark: SparkSession) -> WorkerLocal:
        return WorkerLocal(
            spark,
            partial(DocumentEncoder, Path(self.path).read_text("utf-8"), self.end_id),
        )


class DocumentEncoder:
    """Encode documents without adding special tokens, then append the end-of-document ID.

    If the tokenizer drops whitespace, lowercases and splits on punctuation, a text can be encoded word by
    word. The tokenizer is then only called for words missing from a fixed-size cache, which is several
    times faster. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spellings = {
            ord(letter): self._spelling(letter) for letter in _SMALL_LETTERS
        }
        self._end_id = end_id
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [
                _PROBE,
                "".join(sorted(_SMALL_LETTERS)),
                *added_tokens,
                *map(str.capitalize, added_tokens),
            ]
        )
        self._by_word = self._encode_words(
            pa.array([probe])
        ).values.tolist() == self._ids(probe)

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._by_word:
            ids = self._encode_words(texts)
        else:
            ids_per_text = [
                np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()
            ]
            ids = RaggedArray(
                np.concatenate(ids_per_text),
                sizes_to_bounds([len(ids) for ids in ids_per_text]),
            )
        return RaggedArray(
            np.insert(ids.values, ids.bounds[1:], self._end_id),
            ids.bounds + np.arange(len(ids) + 1),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spelling(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer is not None
            else letter
        )

    def _word_ids(self, word: str) -> list[int]:
        """Encode a word. Lowercase words bypass the normalizer and pre-tokenizer, which would cost twice as much."""
        if _SMALL_LETTERS.issuperset(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        return self._ids(word)

    def _forget(self) -> None:
        # Each cache slot has three uint64s: two for the word's bytes, and one packing its pool offset and token count.
        self._slots = np.zeros((1 << _CACHE_SLOT_BITS, 3), np.uint64)
        self._pool = np.empty(_CACHED_IDS, ID_TYPE)
        self._pooled = 0

    def _encode_words(self, texts: pa.Array) -> RaggedArray:
        if self._pooled >= _CACHED_IDS:
            self._forget()
        data, words = _extract_normalized_words(texts)
        head, tail = (
            pack_uint64(data, words.starts + offset, words.ends) for offset in (0, 8)
        )
        slots = (mix64(head, tail) >> (64 - _CACHE_SLOT_BITS)).view(np.int64)
        cached_head, cached_tail, pool_refs = self._slots.take(slots, axis=0).T
        too_long = words.ends - words.starts > _CACHED_WORD_BYTES

        misses = np.flatnonzero(
            (cached_head != head) | (cached_tail != tail) | too_long
        )
        pool_refs[misses] = self._learn(
            data.tobytes(), words.starts[misses], words.ends[misses]
        )
        cacheable = misses[~too_long[misses]]
        self._slots[slots[cacheable]] = np.stack(
            [head[cacheable], tail[cacheable], pool_refs[cacheable]], axis=1
        )

        starts = (pool_refs >> 32).view(np.int64)
        counts = (pool_refs & 0xFFFFFFFF).view(np.int64)
        return RaggedArray(
            self._pool.take(concat_ranges(starts, counts)),
            sizes_to_bounds(counts)[words.bounds],
        )

    def _learn(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encode each distinct word once, append its IDs to the pool, and return each word's packed offset and count."""
        word_to_index: dict[bytes, int] = {}
        spans = zip(starts.tolist(), ends.tolist())
        word_indices = [
            word_to_index.setdefault(data[start:end], len(word_to_index))
            for start, end in spans
        ]
        ids_per_word = [self._word_ids(word.decode()) for word in word_to_index]
        ids = RaggedArray(
            np.fromiter(chain.from_iterable(ids_per_word), ID_TYPE),
            sizes_to_bounds(list(map(len, ids_per_word))),
        )
        offset, self._pooled = self._pooled, self._pooled + len(ids.values)
        if self._pooled > len(self._pool):
            self._pool.resize(self._pooled, refcheck=False)
        self._pool[offset : self._pooled] = ids.values
        return ((offset + ids.bounds[:-1]) << 32 | ids.sizes)[
            np.array(word_indices, np.int64)
        ]


def _extract_normalized_words(texts: pa.Array) -> tuple[np.ndarray, Spans]:
    """Return UTF-8 bytes and word spans, lowercasing ASCII initials and splitting off a period or comma after a letter."""
    data = utf8_bytes(texts)
    punctuation_offsets = (
        np.flatnonzero((data.values[1:] == ord(".")) | (data.values[1:] == ord(",")))
        + 1
    )
    words = find_word_spans(
        data, punctuation_offsets[_is_letter(data.values[punctuation_offsets - 1])]
    )
    lowercased = data.values.copy()
    lowercased[words.starts[_is_letter(lowercased[words.starts])]] |= _LOWER_CASE_BIT
    return lowercased, words


def _is_letter(codes: np.ndarray) -> np.ndarray:
    lowercased = codes | _LOWER_CASE_BIT
    return (lowercased >= ord("a")) & (lowercased <= ord("z"))
