"""Merge back-office corrections into a stored raw ledger."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import add_pushdown_barrier
from tillbook.operators.corrections import (
    has_valid_change_kind,
    get_latest_versions,
    get_latest_corrections,
)
from tillbook.operators.joins import broadcast_if_small
from tillbook.schema import LEDGER_COLUMNS, conform_to_schema
from tillbook.sources.tables import TABLE_SCHEMAS
from tillbook.storage.key_ranges import merge_nearby_ranges, compute_key_ranges
from tillbook.storage.scratch import materialize
from tillbook.storage.store import (
    FEW_PARTITIONS,
    ROWS_PER_PAGE,
    Store,
    Table,
    Transaction,
)

# Each stored line includes the metadata of its latest correction, which is null for uncorrected lines.
_VERSIONED_LINE_SCHEMA = TABLE_SCHEMAS["line_corrections"]
QUARANTINE = Table("quarantine", _VERSIONED_LINE_SCHEMA)

_MAX_PARTITIONS = 16384
_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class LineChanges:
    """The raw ledger lines removed and added by a merge."""

    removed: DataFrame
    added: DataFrame


class CorrectedLedger:
    """A merge-on-read ledger in ``store``, range-partitioned by ``line_id``.

    Merge cost is roughly proportional to the number of corrections. Files are sorted by ``line_id``, so a
    merge reads only the pages containing affected lines. Corrected lines are appended to their partition's
    overrides, which replace the stored lines at read time. A partition is compacted only when its overrides
    exceed ``override_share`` of its lines. Each task sorts at most about ``lines_per_task`` lines,
    regardless of ledger size.

    Deleted lines are kept as tombstones so that an older, late-arriving upsert cannot restore them.
    Merges are therefore idempotent and order-independent.
    """

    def __init__(
        self,
        store: Store,
        lines_per_partition: int = 20_000_000,
        override_share: float = 0.1,
        lines_per_task: int = 500_000,
    ):
        self.store = store
        self._lines_per_partition = lines_per_partition
        self._override_share = override_share
        self._lines_per_task = lines_per_task

    def start_from(self, ledger: DataFrame) -> None:
        """Initialize the store with the uncorrected ledger, unless it is already initialized."""
        if not self.exists():
            with self.store.transaction() as txn:
                self.stage_start(txn, ledger)

    def merge(self, corrections: DataFrame) -> None:
        """Apply upserts and deletes, and quarantine corrections of any other kind."""
        with self.store.transaction() as txn:
            self.stage_merge(txn, corrections)

    def exists(self) -> bool:
        return "ids_per_partition" in self.store.notes

    def lines(self) -> DataFrame:
        """Return the active raw lines, each with its latest ``correction_id``."""
        base_lines, overrides = map(self.store.read, self._tables(self.store.notes))
        return _get_active_lines(_apply_overrides(base_lines, overrides))

    def overrides(self) -> DataFrame:
        """Return the corrections not yet compacted into their ledger partitions."""
        return self.store.read(self._tables(self.store.notes)[1])

    def quarantine(self) -> DataFrame:
        return self.store.read(QUARANTINE)

    def stage_start(
        self, txn: Transaction, ledger: DataFrame, stats: dict | None = None
    ) -> None:
        """Stage the initial load (see `start_from`) in an existing transaction.

        Pass the precomputed results of `ledger_stats_aggregates` as ``stats`` to avoid a scan.
        """
        stats = stats or ledger.agg(*ledger_stats_aggregates()).first().asDict()
        line_count = stats["count"]
        num_partitions = min(
            line_count // self._lines_per_partition + 1, _MAX_PARTITIONS
        )
        id_span = stats["highest"] - stats["lowest"] if line_count else 0
        txn.notes["ids_per_partition"] = min(
            max(id_span // num_partitions + 1, self._lines_per_partition), _MAX_ID
        )
        table, _ = self._tables(txn.notes)

        null_metadata = dict.fromkeys(
            ("correction_id", "change_kind", "changed_at"), F.lit(None)
        )
        txn.append(
            table,
            self._in_ranges(ledger, line_count).withColumns(null_metadata),
            shuffle=False,
        )

    def stage_merge(self, txn: Transaction, corrections: DataFrame) -> LineChanges:
        """Stage a `merge` in an existing transaction and return the changed lines for further processing."""
        ledger, overrides = self._tables(self.store.notes)
        if "line_counts" not in txn.notes:
            # This is the first merge, so the ledger is unchanged since the initial load.
            line_counts = self.store.partition_sizes(ledger)
            txn.notes["line_counts"] = {
                str(partition): count for partition, count in line_counts.items()
            }
            txn.notes["never_rewritten"] = sorted(line_counts)

        corrections = materialize(
            conform_to_schema(corrections, _VERSIONED_LINE_SCHEMA)
        )
        # Skipping a gap smaller than a page saves no I/O and only enlarges the query plan.
        ranges = merge_nearby_ranges(
            compute_key_ranges(corrections.select("line_id")), ROWS_PER_PAGE
        )
        partitions = ledger.partitions_of(corrections)

        # A ledger partition contains corrected lines only after it has been compacted.
        compacted_partitions = partitions.difference(
            txn.notes.get("never_rewritten", ())
        )
        is_corrected = F.col("correction_id").isNotNull()
        compacted = self.store.read_ranges(ledger, ranges, compacted_partitions).filter(
            is_corrected
        )
        pending = self.store.read_ranges(overrides, ranges, partitions)
        applied = materialize(
            _filter_to_corrected_lines(compacted.union(pending), corrections)
        )
        latest_corrections = get_latest_corrections(corrections.unionByName(applied))
        new_versions = materialize(
            latest_corrections.join(applied, ["correction_id", "line_id"], "left_anti")
        )
        self._stage_overrides(txn, new_versions)

        invalid_corrections = corrections.filter(~has_valid_change_kind()).distinct()
        txn.append(
            QUARANTINE,
            invalid_corrections.join(self.quarantine(), "correction_id", "left_anti"),
        )

        originals = self.store.read_ranges(ledger, ranges, partitions).filter(
            ~is_corrected
        )
        old_versions = _filter_to_corrected_lines(
            originals.unionByName(applied), new_versions
        )
        return LineChanges(
            removed=_get_active_lines(get_latest_versions(old_versions)),
            added=_get_active_lines(new_versions),
        )

    def _stage_overrides(self, txn: Transaction, new_versions: DataFrame) -> None:
        """Append new line versions and compact the partitions that exceed the override threshold."""
        ledger, overrides = self._tables(txn.notes)
        sizes = Counter(txn.notes.get("line_counts"))
        new_counts = _partition_sizes(ledger, new_versions)
        counts = Counter(txn.notes.get("override_counts")) + new_counts
        to_compact = {
            int(partition)
            for partition, count in counts.items()
            if count > self._override_share * sizes[partition]
        }
        needs_compaction = F.expr(ledger.partition).isin(to_compact)
        txn.append(
            overrides,
            new_versions.filter(~needs_compaction),
            shuffle=len(new_counts) > FEW_PARTITIONS,
        )
        if to_compact:
            pending = self.store.read(overrides, to_compact).unionByName(
                new_versions.filter(needs_compaction)
            )
            compacted = _apply_overrides(self.store.read(ledger, to_compact), pending)
            max_lines = sum(
                sizes[partition] + counts[partition]
                for partition in map(str, to_compact)
            )
            txn.replace(
                ledger, self._in_ranges(compacted, max_lines), to_compact, shuffle=False
            )
            txn.drop(overrides, to_compact)
        for partition in map(str, to_compact):
            # The new size is an upper bound, since any override may have been an insert.
            sizes[partition] += counts.pop(partition)
        never_rewritten = sorted(set(txn.notes.get("never_rewritten", ())) - to_compact)
        txn.notes.update(
            line_counts=sizes, override_counts=counts, never_rewritten=never_rewritten
        )

    def _in_ranges(self, lines: DataFrame, max_lines: int) -> DataFrame:
        """Range-partition by ``line_id``, using enough tasks for ``max_lines`` rows to keep each sort small."""
        return lines.repartitionByRange(
            max_lines // self._lines_per_task + 1, "line_id"
        )

    def _tables(self, metadata: dict) -> list[Table]:
        """Return the ledger and overrides table definitions."""
        if "ids_per_partition" not in metadata:
            raise ValueError(
                f"No ledger is stored at {self.store.root}: call start_from first"
            )
        partition_expr = (
            f"pmod(line_id div {metadata['ids_per_partition']}, {_MAX_PARTITIONS})"
        )
        return [
            Table(name, _VERSIONED_LINE_SCHEMA, partition_expr, key="line_id")
            for name in ("ledger", "overrides")
        ]


def ledger_stats_aggregates() -> list[Column]:
    """Return the aggregates used to size ledger partitions: row count and min/max ``line_id``."""
    return [
        F.count("*").alias("count"),
        F.min("line_id").alias("lowest"),
        F.max("line_id").alias("highest"),
    ]


def _partition_sizes(table: Table, df: DataFrame) -> Counter[str]:
    """Count rows per partition, using string keys so that the counts can be committed as JSON."""
    sizes = df.groupBy(F.expr(table.partition)).count().collect()
    return Counter({str(partition): size for partition, size in sizes})


def _filter_to_corrected_lines(
    versions: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Filter ``versions`` to the line IDs in the materialized ``corrections`` with a single semi join.

    Without the barrier, Spark pushes the join into every branch of a union and builds a broadcast for each.
    """
    corrected_ids = broadcast_if_small(corrections.select("line_id"))
    return add_pushdown_barrier(versions, "line_id").join(
        corrected_ids, "line_id", "left_semi"
    )


def _apply_overrides(base_lines: DataFrame, overrides: DataFrame) -> DataFrame:
    unchanged_lines = base_lines.join(
        broadcast_if_small(overrides.select("line_id")), "line_id", "left_anti"
    )
    return unchanged_lines.unionByName(get_latest_versions(overrides))


def _get_active_lines(versions: DataFrame) -> DataFrame:
    active_lines = versions.filter(~F.col("change_kind").eqNullSafe("delete"))
    return active_lines.select("line_id", *LEDGER_COLUMNS, "shop_id", "correction_id")
