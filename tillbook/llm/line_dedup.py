"""Cross-document line deduplication using LSM-style levels of sorted runs of line hashes.

Each line is normalised to a key by trimming ASCII whitespace and lowercasing ASCII letters. Keys are
identified by their 128-bit hashes. A run is a Parquet table of hashes and their document frequencies,
with each file sorted by hash.
"""

from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import concat_ranges
from tillbook.llm.frames import ROW_KEY_TYPE, row_key
from tillbook.llm.tasks import map_batches, iter_text_slices, sanitized_text
from tillbook.operators.joins import skew_join_with_counts
from tillbook.storage.scratch import new_scratch_path, materialize_to_parquet
from tillbook.storage.store import Store, Table

_WHITE_SPACE = " \t\n\v\f\r"


class LineCountStore:
    """Per-line document frequencies for a corpus ingested in batches, stored under ``root``.

    Each batch adds a run to level 0. When a level would reach ``fanout`` runs, they are compacted into one run
    at the next level, so both the run count and write amplification are logarithmic. A batch and its compactions
    are committed atomically. Batches numbered at or below the last committed batch are skipped.
    """

    def __init__(
        self, spark: SparkSession, root: str, min_documents: int = 10, fanout: int = 4
    ):
        if min_documents < 1 or fanout < 2:
            raise ValueError(
                "The least number of documents must be 1 or more, and the fanout 2 or more"
            )
        self._store = Store(spark, root)
        self._min_documents = min_documents
        self._fanout = fanout
        if min_documents > self._store.notes.get("min_documents", min_documents):
            raise ValueError(
                f"These runs count only up to {self._store.notes['min_documents']} documents"
            )

    @property
    def runs_per_level(self) -> list[int]:
        return list(self._store.notes.get("runs_per_level", [0]))

    def add(self, batch_number: int, lines: DataFrame) -> None:
        """Count a batch of `compute_line_hashes` output, skipping hashes that are already frequent in a stored run."""
        if batch_number <= self._store.notes.get("batch_number", -1):
            return
        counts = (
            lines.filter("first")
            .groupBy("line_hash")
            .agg(F.count("*").alias("documents"))
        )
        already_frequent = self._entries().filter(
            F.col("documents") >= self._min_documents
        )
        run = counts.join(already_frequent.hint("merge"), "line_hash", "left_anti")

        with self._store.transaction() as txn:
            run_counts, level = self.runs_per_level, 0
            while level < len(run_counts) and run_counts[level] + 1 >= self._fanout:
                run = run.unionByName(self._store.read(_level_table(level)))
                txn.drop(_level_table(level))
                run_counts[level], level = 0, level + 1
            txn.append(
                _level_table(level),
                (_merge_runs(run) if level else run).sortWithinPartitions("line_hash"),
            )
            run_counts += [0] * (level + 1 - len(run_counts))
            run_counts[level] += 1
            txn.notes.update(
                batch_number=batch_number,
                runs_per_level=run_counts,
                min_documents=self._min_documents,
            )

    def frequent(self) -> DataFrame:
        """Return the ``line_hash`` of every key seen in at least ``min_documents`` documents so far."""
        return (
            _merge_runs(self._entries())
            .filter(F.col("documents") >= self._min_documents)
            .select("line_hash")
        )

    def strip(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove `frequent` lines from ``docs``, given their `compute_line_hashes` output. See `drop_repeated_lines`."""
        frequent_counts = (
            lines.groupBy("line_hash")
            .count()
            .join(self.frequent().hint("merge"), "line_hash", "left_semi")
        )
        key_col, positions_col = (f"{name}_{uuid4().hex}" for name in ("key", "places"))
        lines_to_drop = (
            skew_join_with_counts(
                lines, materialize_to_parquet(frequent_counts), ["line_hash"], "count"
            )
            .groupBy(F.col("row_key").alias(key_col))
            .agg(F.sort_array(F.collect_set("place")).alias(positions_col))
        )
        text_lines = F.split(F.coalesce("text", F.lit("")), "\n")
        output_cols = {
            "text": F.when(F.col(positions_col).isNull(), F.col("text")).otherwise(
                _join_remaining_lines(text_lines, F.col(positions_col))
            ),
            "n_lines": F.array_size(text_lines).cast("long"),
            "n_dropped": F.zeroifnull(F.array_size(positions_col)).cast("long"),
        }
        return (
            docs.join(lines_to_drop, row_key() == F.col(key_col), "left")
            .withColumns(output_cols)
            .drop(key_col, positions_col)
        )

    def _entries(self) -> DataFrame:
        levels = (
            self._store.read(_level_table(level))
            for level in range(len(self.runs_per_level))
        )
        return reduce(DataFrame.unionByName, levels)


def compute_line_hashes(docs: DataFrame) -> DataFrame:
    """Hash every line of ``docs`` with a non-empty key and materialize the result.

    Each row has the document's ``row_key``, the zero-based line position (``place``), the ``line_hash``, and a
    ``first`` flag marking the first occurrence of that hash in the document.
    """
    schema = f"row_key {ROW_KEY_TYPE}, place int, line_hash binary, first boolean"
    return materialize_to_parquet(
        map_batches(
            docs.select(row_key().alias("row_key"), sanitized_text()),
            _hash_lines,
            schema,
        )
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Remove lines from ``text`` whose key occurs in at least ``min_documents`` of the ``docs``.

    Documents are split into ``batches`` and all added to a new `LineCountStore` before any line is removed, so
    batching does not affect the result. Remaining lines are unchanged and joined with line feeds. Adds
    ``n_lines`` (before removal) and ``n_dropped``, overwriting existing columns with those names.

    Blank lines are always kept. A null or empty text counts as one blank line and is unchanged. A text with all
    its lines removed becomes empty. Each key is counted at most once per document. Every row is preserved and
    counts as a document, including duplicates and rows with a null ``doc_id``. Empty input returns an empty
    DataFrame.
    """
    lines = compute_line_hashes(docs)
    store = LineCountStore(
        docs.sparkSession,
        new_scratch_path(docs.sparkSession, "line-runs"),
        min_documents,
    )
    for batch_number in range(batches):
        store.add(
            batch_number,
            lines.filter(F.pmod(F.xxhash64("row_key"), batches) == batch_number),
        )
    return store.strip(docs, lines)


def _level_table(level: int) -> Table:
    return Table(f"level{level}", "line_hash binary, documents bigint")


def _merge_runs(runs: DataFrame) -> DataFrame:
    return runs.groupBy("line_hash").agg(F.sum("documents").alias("documents"))


def _join_remaining_lines(lines: Column, positions: Column) -> Column:
    """Concatenate ``lines`` in linear time, omitting those at ``positions``, which must be sorted ascending."""

    def build_mask_segment(position: Column, previous: Column) -> Column:
        return F.array_append(
            F.array_repeat(F.lit(False), position - previous - 1), True
        )

    mask = F.flatten(
        F.zip_with(
            positions,
            F.slice(F.array_prepend(positions, -1), 1, F.array_size(positions)),
            build_mask_segment,
        )
    )
    return F.array_join(
        F.zip_with(
            lines, mask, lambda line, dropped: F.when(dropped, None).otherwise(line)
        ),
        "\n",
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in iter_text_slices(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        keys = pc.ascii_trim(lines.flatten(), _WHITE_SPACE).cast(pa.large_binary())
        non_empty_idx = np.flatnonzero(pc.binary_length(keys))
        doc_idx = (
            pc.list_parent_indices(lines).to_numpy().astype(np.int64)[non_empty_idx]
        )
        encoded = pc.dictionary_encode(keys.take(non_empty_idx))
        hashes = pa.array(
            map(
                xxhash.xxh3_128_digest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            ),
            pa.binary(),
        )
        is_first = np.zeros(len(non_empty_idx), bool)
        is_first[
            np.unique(
                doc_idx * len(hashes) + encoded.indices.to_numpy(), return_index=True
            )[1]
        ] = True
        positions = concat_ranges(0, lines.value_lengths().to_numpy())[non_empty_idx]
        yield [
            batch["row_key"].take(doc_idx),
            positions,
            hashes.take(encoded.indices),
            is_first,
        ]
