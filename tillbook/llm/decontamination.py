"""Finding benchmark items in a corpus, also where their numbers, names and units have been changed.

Items and documents are cut into windows, both of their plain wording and of their templates. A Bloom
filter of bounded size discards nearly all of the documents' windows where they are made, and the rest
are hash-joined with the items' windows. Windows that match at the same shift make an alignment. It counts
if its slots are consistent: a value that the item repeats is replaced alike each time, and different
names stay different.

A stock phrase may stand in very many items and documents. So an item's commonest windows, as many as cannot
make a leak by themselves, find no documents. They are looked up only in those that its other windows found.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import ROW_KEY_TYPE, row_key
from tillbook.llm.tasks import (
    WorkerLocal,
    map_batches,
    iter_text_slices,
    sanitized_text,
)
from tillbook.llm.templates import KIND_BITS, NAME, Tokens, extract_templates
from tillbook.operators.joins import skew_join_with_counts, lookup_join
from tillbook.storage.scratch import materialize_to_parquet

_WINDOWS = "window long, width int, templated boolean, place long, slots array<long>"
_EXTENTS = "first_word long, last_word long, item_words long, item_tokens long"

_BITS_PER_WINDOW = 128
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover ``min_words`` of the item's words or the fraction
    ``min_share`` of them, whichever is fewer. An item shorter than ``window`` is treated as a single window.
    Items with fewer than ``min_tokens`` tokens are ignored because they would match almost any text.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.7
    min_tokens: int = 5

    def __post_init__(self):
        if not 1 <= self.min_tokens <= self.window:
            raise ValueError(
                "The least number of tokens must be from 1 to the window's"
            )


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) contained in ``docs`` (``doc_id``, ``text``).

    Returns one row per matching document and item, with the document's ``row_key``, the ``item_id`` and three
    word counts: ``item_words``, ``matched_words`` and ``verbatim_words`` (matched without placeholders).
    """
    items = materialize_to_parquet(_extract_item_windows(benchmark, rule))
    doc_windows = materialize_to_parquet(_find_candidate_windows(docs, items))
    required_words = F.least(
        F.lit(rule.min_words), F.col("item.item_words") * rule.min_share
    )
    alignments = (
        _matches(doc_windows, items.drop("width"), required_words)
        .groupBy("row_key", "item", "templated", F.col("place") - F.col("item_place"))
        .agg(
            _collect_distinct_elements(F.sequence("first_word", "last_word")).alias(
                "words"
            ),
            _collect_distinct_elements(F.arrays_zip("item_slots", "slots")).alias(
                "bindings"
            ),
        )
    )
    return (
        alignments.filter(_has_consistent_bindings(F.col("bindings")))
        .groupBy("row_key", "item")
        .agg(
            F.size(_collect_distinct_elements(F.col("words"))).alias("matched_words"),
            F.size(
                _collect_distinct_elements(F.when(~F.col("templated"), F.col("words")))
            ).alias("verbatim_words"),
        )
        .filter(F.col("matched_words") >= required_words)
        .select("row_key", "item.*", "matched_words", "verbatim_words")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Report which ``benchmark`` items appear in the full text of each row of ``docs``.

    Returns ``doc_id``, ``contaminated``, ``n_items``, ``items`` (comma-separated IDs in ascending order),
    ``matched_words`` (summed over items) and ``n_altered`` (the number of items that match better as a template).

    Null or empty documents and items never match. Rows with a null or duplicate ID are evaluated on their
    own text, and duplicate rows are all reported. An item with a null ID is counted but not listed.
    Other columns are ignored. If the benchmark is empty, no document is contaminated.
    """
    leaks = (
        find_benchmark_leaks(docs, benchmark, rule)
        .groupBy("row_key")
        .agg(
            F.count("*").alias("n_items"),
            F.concat_ws(
                ",", F.sort_array(F.collect_set("item_id")).cast("array<string>")
            ).alias("items"),
            F.sum("matched_words").alias("matched_words"),
            F.count_if(F.col("matched_words") > F.col("verbatim_words")).alias(
                "n_altered"
            ),
        )
    )
    return (
        docs.select("doc_id", row_key().alias("row_key"))
        .join(leaks, "row_key", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            *leaks.drop("row_key").columns,
        )
        .fillna({"n_items": 0, "items": "", "matched_words": 0, "n_altered": 0})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that `contamination_report` would flag, keeping all columns."""
    contaminated_keys = materialize_to_parquet(
        find_benchmark_leaks(docs, benchmark, rule).select("row_key").distinct()
    )
    return docs.join(
        contaminated_keys, row_key() == contaminated_keys["row_key"], "left_anti"
    )


def _matches(
    doc_windows: DataFrame, items: DataFrame, required_words: Column
) -> DataFrame:
    """Join document and item windows on their hash, for every pair that could share ``required_words`` words."""
    items = materialize_to_parquet(_flag_boilerplate_windows(items, required_words))
    boilerplate = items.filter("stock")
    seed_matches = lookup_join(doc_windows, items.filter("NOT stock"), ["window"])
    if boilerplate.isEmpty():
        return seed_matches
    boilerplate_candidates = lookup_join(
        seed_matches.select("row_key", "item").distinct(), boilerplate, ["item"]
    )
    return seed_matches.unionByName(
        boilerplate_candidates.join(doc_windows.distinct(), ["row_key", "window"])
    )


def _flag_boilerplate_windows(items: DataFrame, required_words: Column) -> DataFrame:
    """Flag each item's most widely shared windows as ``stock``, covering fewer than ``required_words`` words."""
    window_counts = materialize_to_parquet(
        items.groupBy("window").agg(F.count("*").alias("holders"))
    )
    with_counts = skew_join_with_counts(items, window_counts, ["window"], "holders")
    counts_desc = F.sort_array(F.collect_list("holders"), asc=False)
    thresholds = (
        with_counts.select(
            "item",
            F.explode(F.sequence("first_word", "last_word")).alias("word"),
            "holders",
        )
        .groupBy("item", "word")
        .agg(F.max("holders").alias("holders"))
        .groupBy("item")
        .agg(
            F.get(counts_desc, F.ceil(required_words).cast("int") - 1).alias("bar"),
            F.max("holders").alias("most"),
        )
        .filter("most > bar")
    )
    with_thresholds = lookup_join(
        with_counts, materialize_to_parquet(thresholds.drop("most")), ["item"], "left"
    )
    return with_thresholds.withColumn(
        "stock", F.col("holders") > F.coalesce("bar", "holders")
    ).drop("holders", "bar")


def _collect_distinct_elements(arrays: Column) -> Column:
    """Aggregate arrays into their distinct elements. The result size is bounded by the item's word count."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _has_consistent_bindings(bindings: Column) -> Column:
    name_bindings = F.filter(
        bindings, lambda binding: binding.slots.bitwiseAND(KIND_BITS) == NAME
    )
    has_single_replacement = F.size(F.array_distinct(bindings.item_slots)) == F.size(
        bindings
    )
    return has_single_replacement & (
        F.size(F.array_distinct(name_bindings.slots)) == F.size(name_bindings)
    )


def _extract_item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Extract item windows. To be informative, a template window needs a slot and at least half literal words."""
    shapes = [
        (templated, width)
        for templated in (False, True)
        for width in range(rule.min_tokens, rule.window + 1)
    ]
    windows = map_batches(
        benchmark.select(F.col("item_id").alias("key"), sanitized_text()),
        partial(
            _extract_windows,
            shapes=shapes,
            choose=lambda hashes: np.arange(len(hashes)),
        ),
        f"item_id {dict(benchmark.dtypes)['item_id']}, {_WINDOWS}, {_EXTENTS}",
    )
    return (
        windows.filter(F.col("width") == F.least("item_tokens", F.lit(rule.window)))
        .filter(~F.col("templated") | F.size("slots").between(1, F.col("width") / 2))
        .withColumnsRenamed({"place": "item_place", "slots": "item_slots"})
        .withColumn("item", F.struct("item_id", "item_words"))
        .drop("item_id", "item_words", "item_tokens")
    )


def _find_candidate_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Prefilter document windows with a Bloom filter of item windows, keeping all matches and a few false positives."""
    shape_counts = items.groupBy("templated", "width").count().collect()
    num_bits = min(
        1
        << (
            _BITS_PER_WINDOW * (1 + sum(row["count"] for row in shape_counts))
        ).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = F.array(
        *(
            F.shiftrightunsigned("window", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    sparse_bitset = (
        items.select(F.explode(probes).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[sparse_bitset["cell"].to_numpy()] = sparse_bitset["bits"].to_numpy()

    bloom_filter = WorkerLocal(docs.sparkSession, lambda: bitset)
    shapes = [(row.templated, row.width) for row in shape_counts]
    return map_batches(
        docs.select(row_key().alias("key"), sanitized_text()),
        partial(
            _extract_windows,
            shapes=shapes,
            choose=lambda hashes: _probe_bloom_filter(bloom_filter.value, hashes),
        ),
        f"row_key {ROW_KEY_TYPE}, {_WINDOWS}, {_EXTENTS}",
    ).select("row_key", "window", "place", "slots")


def _probe_bloom_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    positions = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit_idx = (hashes >> shift).view(np.int64) & (64 * len(bitset) - 1)
        hits = np.flatnonzero(bitset.take(bit_idx >> 6) >> (bit_idx & 63) & 1)
        positions, hashes = positions[hits], hashes[hits]
    return positions


def _extract_windows(
    batches: Iterator[pa.RecordBatch],
    shapes: list[tuple[bool, int]],
    choose: Callable[[np.ndarray], np.ndarray],
) -> Iterator[list]:
    for batch in iter_text_slices(batches):
        token_views = extract_templates(batch["text"])
        for templated, width in shapes:
            tokens: Tokens = token_views[templated]
            hashes = tokens.windows(width)
            positions = choose(hashes)
            positions = positions[
                tokens.texts_of(positions) == tokens.texts_of(positions + width - 1)
            ]
            text_idx = tokens.texts_of(positions)
            text_starts = tokens.bounds[text_idx]
            text_ends = tokens.bounds[text_idx + 1]
            yield [
                batch["key"].take(text_idx),
                hashes[positions].view(np.int64),
                np.full(len(positions), width),
                np.full(len(positions), templated),
                positions - text_starts,
                tokens.slots(positions, width).as_lists(),
                tokens.words[positions] - tokens.words[text_starts],
                tokens.words[positions + width] - tokens.words[text_starts] - 1,
                tokens.words[text_ends] - tokens.words[text_starts],
                text_ends - text_starts,
            ]
