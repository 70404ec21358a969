"""Parquet tables that an incremental job updates in a single atomic transaction.

Overwriting a Parquet folder loses data if the job fails midway. Instead, every write goes to a new
folder, and a small versioned commit file then lists the folders that make up each table. Readers
use the latest commit, so they see all of a run or none of it. A store supports one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import count, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schema import conform_to_schema
from tillbook.session import clone_session, run_concurrently
from tillbook.storage.folders import Folder
from tillbook.storage.key_ranges import build_range_filters

# Up to this many partitions, writing rows directly is cheaper than shuffling them first.
FEW_PARTITIONS = 4

# Once a partition has this many folders at the same compaction level, they are compacted into one.
FOLDERS_PER_MERGE = 8

# A Parquet page is the smallest unit that a reader can skip.
ROWS_PER_PAGE = 1000
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": str(ROWS_PER_PAGE)}

# Only Spark's DataSource V2 Parquet reader can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# Unless more than two concurrent writers are allowed, a task sorts all its rows before writing to two partitions.
PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 3}

_COMMITS_FOLDER = "_commits"
_PARTITION_COLUMN = "part"
_MERGE_MARKER = "-m"


@dataclass(frozen=True)
class Table:
    """A table definition. ``partition`` is a non-null integer SQL expression.

    Updates rewrite whole partitions, so the expression should group rows that change together,
    and its cardinality should be low enough for the file system to hold a folder per value. Files are
    sorted by the optional bigint column ``key`` to make range scans cheap.
    """

    name: str
    schema: str
    partition: str | None = None
    key: str | None = None

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of ``df``."""
        return {
            row[0] for row in df.selectExpr(self.partition or "0").distinct().collect()
        }


@dataclass
class Transaction:
    """The staged changes of one run. ``notes`` is JSON metadata committed with them, such as job progress."""

    notes: dict
    writes: list[tuple[Table, DataFrame, bool]] = field(default_factory=list)
    drops: list[tuple[Table, Collection[int] | None]] = field(default_factory=list)
    splits: list[tuple[Table, Table, DataFrame, str]] = field(default_factory=list)

    def append(self, table: Table, df: DataFrame, shuffle: bool = True) -> None:
        """Append rows. Without a ``shuffle`` by partition, every task may write a file in every partition."""
        self.writes.append((table, df, shuffle))

    def drop(self, table: Table, partitions: Collection[int] | None = None) -> None:
        """Drop previously committed data from the given partitions, or from the whole table."""
        self.drops.append((table, partitions))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        self.drop(table, partitions)
        self.append(table, df, shuffle)

    def replace_split(
        self, main_table: Table, side_table: Table, df: DataFrame, flag_col: str
    ) -> None:
        """Overwrite two tables that have no partitions or sort keys in one pass over ``df``.

        A row goes to ``side_table`` if ``flag_col`` is true, and to ``main_table`` if it is false. The side table
        must have all columns of the main one. The session of ``df`` should use `PARTITIONED_WRITE_SETTINGS`.
        """
        self.splits.append((main_table, side_table, df, flag_col))


class Store:
    """The tables of one job under ``root``, as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        commits = self._folder.entries(_COMMITS_FOLDER)
        self._state = {"version": 0, "notes": {}, "tables": {}}
        if commits:
            self._state = json.loads(
                self._folder.read_text(f"{_COMMITS_FOLDER}/{commits[-1]}")
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def notes(self) -> dict:
        return dict(self._state["notes"])

    def partitions(self, table: Table) -> set[int]:
        return set(self._folders(table).values())

    def partition_sizes(self, table: Table) -> Counter[int]:
        """Return the row count per partition of a partitioned table, reading only the Parquet footers."""
        reader = clone_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS).read.schema(
            table.schema
        )
        paths = sorted(f"{self.root}/{folder}" for folder in self._folders(table))
        row_counts: Counter[int] = Counter()
        for base_path, folders in groupby(paths, lambda path: path.rpartition("/")[0]):
            row_counts.update(
                dict(
                    reader.option("basePath", base_path)
                    .parquet(*folders)
                    .groupBy(_PARTITION_COLUMN)
                    .count()
                    .collect()
                )
            )
        return row_counts

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions. Later commits do not affect the result."""
        folders = self._folders(table)
        return self._scan(
            table,
            [
                folder
                for folder in folders
                if partitions is None or folders[folder] in partitions
            ],
        )

    def read_ranges(
        self,
        table: Table,
        ranges: list[tuple[int, int]],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read rows whose key is in ``ranges`` (see `compute_key_ranges`), skipping pages outside those ranges."""
        return reduce(
            DataFrame.union,
            map(
                self.read(table, partitions).where,
                build_range_filters(table.key, ranges),
            ),
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage changes, then write and commit them atomically if the block exits without an error."""
        txn = Transaction(self.notes)
        yield txn

        written_folders = run_concurrently(
            self.spark, [partial(self._write, *write) for write in txn.writes]
        )
        tables = {
            name: dict(folders) for name, folders in self._state["tables"].items()
        }
        for table, dropped_partitions in txn.drops:
            tables[table.name] = {
                folder: partition
                for folder, partition in tables.get(table.name, {}).items()
                if dropped_partitions is not None
                and partition not in dropped_partitions
            }
        for (table, *_), folders in zip(txn.writes, written_folders, strict=True):
            tables.setdefault(table.name, {}).update(folders)
        for table in {table for table, *_ in txn.writes}:
            tables[table.name] = self._compacted(table, tables[table.name])
        for split in txn.splits:
            tables |= self._write_split(*split)

        state = {"version": self.version + 1, "notes": txn.notes, "tables": tables}
        self._folder.create_text(
            f"{_COMMITS_FOLDER}/{state['version']:012}.json", json.dumps(state)
        )
        self._state = state

    def obsolete_folders(self) -> list[str]:
        """List folders that the latest commit does not reference, for a retention job to remove between runs."""
        obsolete = []
        for name, folders in self._state["tables"].items():
            for write_id in self._folder.entries(name):
                data_folders = self._partition_folders(f"{name}/{write_id}") or [
                    f"{name}/{write_id}"
                ]
                obsolete += [
                    f"{self.root}/{folder}"
                    for folder in data_folders
                    if folder not in folders
                ]
        return obsolete

    def _folders(self, table: Table) -> dict[str, int]:
        return self._state["tables"].get(table.name, {})

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self.spark.sql(
                f"SELECT CAST(NULL AS STRUCT<{table.schema}>) AS empty WHERE false"
            ).select("empty.*")
        return self.spark.read.schema(table.schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )

    def _compacted(self, table: Table, folders: dict[str, int]) -> dict[str, int]:
        """Run tiered compaction, keeping folder count and write amplification logarithmic in the number of runs."""
        for level in count():
            tier = {
                folder: partition
                for folder, partition in folders.items()
                if _get_merge_count(folder) == level
            }
            folder_counts = Counter(tier.values())
            to_compact = {
                folder
                for folder, partition in tier.items()
                if folder_counts[partition] >= FOLDERS_PER_MERGE
            }
            if not to_compact:
                return folders
            needs_shuffle = (
                len({folders[folder] for folder in to_compact}) > FEW_PARTITIONS
            )
            compacted = self._write(
                table, self._scan(table, to_compact), needs_shuffle, level + 1
            )
            folders = {
                folder: folders[folder]
                for folder in folders
                if folder not in to_compact
            } | compacted

    def _write(
        self, table: Table, df: DataFrame, shuffle: bool, compaction_level: int = 0
    ) -> dict[str, int]:
        """Write ``df`` to a new folder and return a mapping of its data folders to partition values."""
        folder = f"{table.name}/{self.version + 1:06}-{uuid.uuid4().hex}{_MERGE_MARKER * compaction_level}"
        df = conform_to_schema(df, table.schema)
        partition_cols = [_PARTITION_COLUMN] if table.partition else []
        if partition_cols:
            df = df.withColumn(_PARTITION_COLUMN, F.expr(table.partition))
            df = df.hint("rebalance", _PARTITION_COLUMN) if shuffle else df
        writer = df.write
        if table.key:
            writer = df.sortWithinPartitions(*partition_cols, table.key).write.options(
                **_SMALL_PAGE_OPTIONS
            )
        writer.parquet(f"{self.root}/{folder}", partitionBy=partition_cols)
        return self._partition_folders(folder) if partition_cols else {folder: 0}

    def _write_split(
        self, main_table: Table, side_table: Table, df: DataFrame, flag_col: str
    ) -> dict[str, dict[str, int]]:
        """Write ``df`` partitioned by ``flag_col``, move each folder to its table, and return the folders by table."""
        write_id = f"{self.version + 1:06}-{uuid.uuid4().hex}"
        staging_dir = f"{main_table.name}/{write_id}-draft"
        df = conform_to_schema(
            df.withColumnRenamed(flag_col, _PARTITION_COLUMN),
            f"{side_table.schema}, {_PARTITION_COLUMN} int",
        )
        df.dropna(subset=_PARTITION_COLUMN).write.parquet(
            f"{self.root}/{staging_dir}", partitionBy=_PARTITION_COLUMN
        )

        tables: dict[str, dict[str, int]] = {main_table.name: {}, side_table.name: {}}
        for folder, is_side in self._partition_folders(staging_dir).items():
            name = side_table.name if is_side else main_table.name
            self._folder.move(folder, f"{name}/{write_id}")
            tables[name] = {f"{name}/{write_id}": 0}
        return tables

    def _partition_folders(self, folder: str) -> dict[str, int]:
        prefix = f"{_PARTITION_COLUMN}="
        names = [
            name for name in self._folder.entries(folder) if name.startswith(prefix)
        ]
        return {f"{folder}/{name}": int(name.removeprefix(prefix)) for name in names}


def _get_merge_count(folder: str) -> int:
    return folder.split("/")[1].count(_MERGE_MARKER)
