"""Language identification using prediction by partial matching (PPM).

Each language has a context tree that stores next-byte counts for each byte context. A text is assigned
the language whose tree encodes it in the fewest bits. Counts are not updated during scoring, so each
text is scored independently within its partition, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import RaggedArray, concat_ranges, run_starts, utf8_bytes
from tillbook.llm.tasks import (
    WorkerLocal,
    map_batches,
    iter_text_slices,
    sanitized_text,
    with_text_results,
)
from tillbook.storage.scratch import materialize_to_parquet

UNDETERMINED = "und"
MAX_ORDER = 6

_ALPHABET_SIZE = 256
_MAX_BUFFERED_NGRAMS = 1 << 21


class ContextTree:
    """PPM statistics for one language, using escape method C with exclusion.

    If a context occurred ``total`` times with ``distinct`` different next bytes, a byte seen ``n`` times has
    probability ``n / (total + distinct)``. An unseen byte escapes to the next shorter context with probability
    ``distinct / (total + distinct)``, and the counts of the bytes already ruled out are excluded there. After
    escaping the empty context, the distribution over the remaining bytes is uniform.

    An n-gram is encoded as a base-256 integer: a leading 1 followed by its bytes, most recent last.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        sort_idx = np.argsort(ngrams)
        self._grams = ngrams[sort_idx]
        counts = counts[sort_idx].astype(float)
        starts = np.flatnonzero(run_starts(self._grams >> 8))
        self._contexts = self._grams[starts] >> 8
        distinct = np.diff(starts, append=len(ngrams))
        mass = np.add.reduceat(counts, starts) + distinct
        self._gram_bits = np.log2(np.repeat(mass, distinct) / counts)

        excluded = np.add.reduceat(
            counts[np.searchsorted(self._grams, _ngram_suffixes(self._grams))], starts
        )
        remaining = (
            1
            - excluded
            / mass[np.searchsorted(self._contexts, _ngram_suffixes(self._contexts))]
        )
        remaining[0] = 1 - distinct[0] / _ALPHABET_SIZE
        self._escape_bits = np.log2(mass / distinct * remaining)

    def __len__(self) -> int:
        return len(self._grams)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each n-gram's last byte given its context. N-grams must be equal in length."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(ngrams) and ngrams[0] > 1:
            idx, found = _search_sorted(self._grams, ngrams)
            bits[pending[found]] += self._gram_bits[idx[found]]
            ngrams, pending = ngrams[~found], pending[~found]
            idx, found = _search_sorted(self._contexts, ngrams >> 8)
            bits[pending[found]] += self._escape_bits[idx[found]]
            ngrams = _ngram_suffixes(ngrams)
        bits[pending] += np.log2(_ALPHABET_SIZE)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        ngrams = _grams(utf8_bytes(texts), self.order)
        encoded = pc.dictionary_encode(ngrams.values)
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.int64)
        sorted_ngrams, ranks = np.unique(unique_ngrams, return_inverse=True)
        costs = (
            tree.code_lengths(sorted_ngrams)[ranks] for tree in self.trees.values()
        )
        return np.stack(
            [RaggedArray(cost.take(indices), ngrams.bounds).sums() for cost in costs],
            axis=1,
        )

    def predict(self, texts: pa.Array) -> list:
        if not self.trees:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            ]
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return [
            np.where(
                has_letter,
                np.array(list(self.trees), object)[bits.argmin(axis=1)],
                UNDETERMINED,
            ),
            has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=~has_letter,
            ),
        ]


def fit_language_model(
    examples: DataFrame, order: int = 3, max_grams: int = 2_000_000
) -> LanguageModel:
    """Count the byte n-grams in ``examples`` (``text``, ``lang``) and build a context tree per language.

    Tasks pre-aggregate their counts and the shuffle is keyed by language and n-gram, so skew towards one
    language is safe. The model keeps at most ``max_grams`` n-grams, with an equal budget per language, and
    prunes the rarest to fit. Rows without a language or text are ignored. Duplicate rows are counted once
    per occurrence.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    labelled = examples.filter(F.col("lang").isNotNull()).select(
        "lang", sanitized_text()
    )
    partial_counts = map_batches(
        labelled,
        partial(_count_ngrams, order=order),
        "lang string, gram long, count long",
    )
    suffixes = [
        F.col("gram") % _ALPHABET_SIZE**size + _ALPHABET_SIZE**size
        for size in range(1, order + 2)
    ]
    counts = materialize_to_parquet(
        partial_counts.select(
            "lang", F.explode(F.array(*suffixes)).alias("gram"), "count"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    pruned_counts = _prune_rare_ngrams(counts, max_grams).toArrow()
    trees = {}
    for language in sorted(pruned_counts["lang"].unique().to_pylist()):
        language_counts = pruned_counts.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            language_counts["gram"].to_numpy(), language_counts["count"].to_numpy()
        )
    return LanguageModel(order, trees)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``bits_per_byte``, computed from each row's full ``text``.

    The score is the predicted language's probability, normalised over the model's languages. Ties are broken
    by code point order. A high ``bits_per_byte`` means no language fits the text well. The result is
    `UNDETERMINED` with score 0 if the text is null or has no letters, or if the model has no languages. All
    rows are preserved, including duplicates, and existing columns with the same names are overwritten.
    """
    worker_model = WorkerLocal(docs.sparkSession, lambda: model)
    schema = "lang_pred string, lang_score double, bits_per_byte double"
    return with_text_results(
        docs, lambda texts: worker_model.value.predict(texts), schema
    )


def _prune_rare_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Prune at power-of-two counts. A suffix is at least as frequent as its n-gram, so the result is still a tree."""
    counts = counts.withColumn("magnitude", F.length(F.bin("count")))
    histogram = counts.groupBy("lang", "magnitude").agg(F.count("*").alias("grams"))
    language_budget = histogram.select(
        F.try_divide(F.lit(max_grams), F.count_distinct("lang"))
    ).scalar()
    running_total = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(F.desc("magnitude"))
    )
    within_budget = histogram.withColumn("grams", running_total).filter(
        F.col("grams") <= language_budget
    )
    return counts.join(within_budget, ["lang", "magnitude"], "left_semi").select(
        "lang", "gram", "count"
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[list]:
    buffer = defaultdict(list)
    for batch in iter_text_slices(batches):
        for language in batch["lang"].unique():
            ngrams = _grams(
                utf8_bytes(batch["text"].filter(pc.equal(batch["lang"], language))),
                order,
            )
            buffer[language.as_py()].append(
                np.unique(ngrams.values, return_counts=True)
            )
        if (
            sum(len(ngrams) for chunks in buffer.values() for ngrams, _ in chunks)
            > _MAX_BUFFERED_NGRAMS
        ):
            yield from _flush_counts(buffer)
    yield from _flush_counts(buffer)


def _flush_counts(buffer: dict[str, list]) -> Iterator[list]:
    while buffer:
        language, chunks = buffer.popitem()
        ngrams, counts = map(np.concatenate, zip(*chunks))
        sort_idx = np.argsort(ngrams, kind="stable")
        starts = np.flatnonzero(run_starts(ngrams[sort_idx]))
        yield [
            pa.repeat(language, len(starts)),
            ngrams[sort_idx[starts]],
            np.add.reduceat(counts[sort_idx], starts),
        ]


def _grams(texts: RaggedArray, order: int) -> RaggedArray:
    """Encode each byte and its ``order`` preceding bytes as an n-gram. Left-pad with 0xFF, which UTF-8 never uses."""
    padded = np.concatenate(
        [np.zeros(7, np.uint8), texts.values, np.zeros(1, np.uint8)]
    )
    sentinel = _ALPHABET_SIZE ** (order + 1)
    ngrams = np.ndarray(len(texts.values), ">i8", padded, strides=(1,)).astype(np.int64)
    ngrams &= sentinel - 1
    ngrams |= sentinel
    n_padded = np.minimum(texts.sizes, order)
    ngrams[
        concat_ranges(texts.bounds[:-1], n_padded)
    ] |= sentinel - _ALPHABET_SIZE ** concat_ranges(1, n_padded)
    return RaggedArray(ngrams, texts.bounds)


def _ngram_suffixes(ngrams: np.ndarray) -> np.ndarray:
    """Drop the first byte of each n-gram. The empty n-gram is unchanged."""
    powers = _ALPHABET_SIZE ** np.arange(MAX_ORDER + 2)
    sentinel = powers.take(
        np.searchsorted(powers, ngrams, side="right") - 2, mode="clip"
    )
    return ngrams & (sentinel - 1) | sentinel


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.searchsorted(sorted_values, queries)
    return idx, sorted_values.take(idx, mode="clip") == queries
