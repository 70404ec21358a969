"""Store token IDs in raw binary shards, with a minimal perfect hash index from document ID to location.

Directory layout:

- ``shards/*.ids``: raw 16- or 32-bit little-endian token IDs, in ascending ``doc_id`` order.
- ``index/*.mph``: the pilots of a perfect hash function, followed by one `_INDEX_ENTRY_TYPE` record per slot.
  A document's entry is in index partition ``crc32(doc_id as text) mod num_partitions``.
- ``contents/``: a Parquet table listing the documents.
- ``manifest.json``: the token ID dtype and ordered file lists, written last. Each task attempt uses a unique
  filename, so orphaned files from a lost executor are never listed or read.

Tasks open files through Arrow, so the directory must be on a shared mount, HDFS, S3, GCS or Azure.
"""

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import RaggedArray, sizes_to_bounds, run_starts
from tillbook.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_fingerprints,
    compute_slots,
)
from tillbook.llm.tasks import (
    WorkerLocal,
    split_batches_by_key,
    map_batches,
    slice_by_size,
    iter_text_slices,
    iter_group_batches,
    sanitized_text,
)
from tillbook.llm.tokens import ID_TYPE, Vocabulary
from tillbook.storage.folders import Folder

_INDEX_ENTRY_TYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class TokenStore:
    """A persisted store. ``shards`` holds (file, global token offset) pairs and ``parts`` (file, key count) pairs."""

    root: str
    id_type: str
    shards: list[tuple[str | None, int]]
    parts: list[tuple[str | None, int]]

    @classmethod
    def open(cls, root: str) -> "TokenStore":
        with _open_input(root, _MANIFEST) as manifest:
            return cls(root, **json.loads(manifest.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token IDs, or None if not found. Uses at most three reads and does not need Spark."""
        filename, num_slots = self.parts[
            zlib.crc32(str(doc_id).encode()) % len(self.parts)
        ]
        if not num_slots:
            return None
        fingerprint = compute_fingerprints([doc_id])
        with _open_input(self.root, filename) as index:
            pilot = _read_array(
                index, PILOT_TYPE, compute_buckets(fingerprint, num_slots)[0], 1
            )
            (entry,) = _read_array(
                index,
                _INDEX_ENTRY_TYPE,
                compute_slots(fingerprint, pilot, num_slots)[0],
                1,
                _entries_offset(num_slots),
            )
        if entry["fingerprint"] != fingerprint[0]:
            return None
        with _open_input(self.root, self.shards[entry["shard"]][0]) as shard:
            return _read_array(
                shard, np.dtype(self.id_type), entry["offset"], entry["n_tokens"]
            )


def write_token_store(
    docs: DataFrame, root: str, vocabulary: Vocabulary, keys_per_part: int = 1 << 20
) -> TokenStore:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write a token store to the new directory ``root``.

    Texts are range-partitioned by ``doc_id`` in a single shuffle, and each task streams one shard. The index
    is built in partitions of up to roughly ``keys_per_part`` keys, with one task per partition.

    Null or empty text is stored as just the end token, and text is never truncated. Every row is written.
    Rows with a null ``doc_id`` sort first and are not indexed. For duplicate IDs, the index points to the
    first row in text hash order. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    id_type = vocabulary.id_type()
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        docs.select("doc_id", sanitized_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_shard = partial(
        _write_shard, root=root, encoders=vocabulary.encoders(spark), id_type=id_type
    )
    map_batches(
        sorted_df, write_shard, f"{_LOCATION_SCHEMA}, file string"
    ).write.parquet(f"{root}/contents")
    contents_df = _read_contents(spark, root)

    # Collects only one row per shard file.
    shard_stats = (
        contents_df.groupBy("shard", "file")
        .agg(F.sum("n_tokens"), F.count("doc_id").alias("keys"))
        .collect()
    )
    filenames, token_counts = zip(
        *_list_files_by_number(
            shard_stats, max((row.shard for row in shard_stats), default=0) + 1
        )
    )
    num_partitions = max(
        len(shard_stats), sum(row["keys"] for row in shard_stats) // keys_per_part + 1
    )
    entries_df = (
        contents_df.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("place"))
        .select(_index_partition_id(num_partitions), "doc_id", "place.*")
        .repartitionById(num_partitions, "part")
    )
    index_files = map_batches(
        entries_df,
        partial(_write_index, root=root),
        "part int, file string, slots long",
    ).collect()

    store = TokenStore(
        root,
        id_type.str,
        list(zip(filenames, sizes_to_bounds(token_counts).tolist())),
        _list_files_by_number(index_files, num_partitions),
    )
    manifest = {name: value for name, value in asdict(store).items() if name != "root"}
    Folder(spark, root).create_text(_MANIFEST, json.dumps(manifest))
    return store


def read_stored_ids(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Return the ``doc_id`` of every row written to the store."""
    return _read_contents(spark, store.root).select("doc_id")


def read_tokens(keys_df: DataFrame, store: TokenStore) -> DataFrame:
    """Look up each ``doc_id`` of ``keys_df`` in the index and read its token IDs from the shards.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, and ``ids`` as little-endian
    32-bit integers. Null and unknown keys are dropped, and duplicate keys yield one row per occurrence.
    Only keys and locations are shuffled, and reads of adjacent documents are coalesced.
    """
    shared = WorkerLocal(keys_df.sparkSession, lambda: store)
    lookup_keys_df = (
        keys_df.select(F.col("doc_id").cast("long"))
        .dropna()
        .select(_index_partition_id(len(store.parts)), "doc_id")
    )
    locations_df = map_batches(
        lookup_keys_df.repartitionById(len(store.parts), "part"),
        partial(_locate, shared=shared),
        _LOCATION_SCHEMA,
    )
    sorted_df = locations_df.repartitionById(
        len(store.shards), "shard"
    ).sortWithinPartitions("shard", "offset")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(sorted_df, partial(_read_documents, shared=shared), schema)


def _read_contents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"{_LOCATION_SCHEMA}, file string").parquet(
        f"{root}/contents"
    )


def _index_partition_id(num_partitions: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_partitions)
        .cast("int")
        .alias("part")
    )


def _list_files_by_number(
    files: list, num_partitions: int
) -> list[tuple[str | None, int]]:
    """Return (filename, size) for each partition in order. Empty partitions have no file and get (None, 0)."""
    files_by_partition = {
        partition_id: (filename, size) for partition_id, filename, size, *_ in files
    }
    return [
        files_by_partition.get(partition_id, (None, 0))
        for partition_id in range(num_partitions)
    ]


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    root: str,
    encoders: WorkerLocal,
    id_type: np.dtype,
) -> Iterator[list]:
    slices = iter_text_slices(batches)
    if (first_slice := next(slices, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    filename = f"shards/{shard_id:06}-{uuid.uuid4().hex}.ids"
    with _open_output(root, filename) as shard:
        for batch in chain([first_slice], slices):
            ids = encoders.value.encode(batch["text"])
            shard.write(ids.values.astype(id_type))
            yield [
                batch["doc_id"],
                [shard_id] * len(batch),
                tokens_written + ids.bounds[:-1],
                ids.sizes,
                [filename] * len(batch),
            ]
            tokens_written += len(ids.values)


def _write_index(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[list]:
    for batch in iter_group_batches(batches, "part"):
        partition_id = batch["part"][0].as_py()
        num_slots = len(batch)
        fingerprints = compute_fingerprints(batch["doc_id"].to_numpy())
        pilots = find_pilots(fingerprints)
        slot_indices = compute_slots(
            fingerprints, pilots[compute_buckets(fingerprints, num_slots)], num_slots
        )
        entries = np.empty(num_slots, _INDEX_ENTRY_TYPE)
        entries["fingerprint"][slot_indices] = fingerprints
        for field in _LOCATION_COLUMNS:
            entries[field][slot_indices] = batch[field].to_numpy()
        filename = f"index/{partition_id:06}-{uuid.uuid4().hex}.mph"
        with _open_output(root, filename) as index:
            index.write(pilots.tobytes() + entries.tobytes())
        yield [[partition_id], [filename], [num_slots]]


def _locate(batches: Iterator[pa.RecordBatch], shared: WorkerLocal) -> Iterator[list]:
    store, loaded_partition_id = shared.value, None
    for (partition_id,), batch in split_batches_by_key(batches, "part"):
        filename, num_slots = store.parts[partition_id]
        if not num_slots:
            continue
        if loaded_partition_id != partition_id:
            with _open_input(store.root, filename) as index:
                pilots = _read_array(index, PILOT_TYPE, 0, bucket_count(num_slots))
                entries, loaded_partition_id = (
                    _read_array(
                        index,
                        _INDEX_ENTRY_TYPE,
                        0,
                        num_slots,
                        _entries_offset(num_slots),
                    ),
                    partition_id,
                )
        fingerprints = compute_fingerprints(batch["doc_id"].to_numpy())
        candidates = entries[
            compute_slots(
                fingerprints,
                pilots[compute_buckets(fingerprints, num_slots)],
                num_slots,
            )
        ]
        is_match = candidates["fingerprint"] == fingerprints
        yield [
            batch["doc_id"].filter(is_match),
            *(candidates[field][is_match] for field in _LOCATION_COLUMNS),
        ]


def _read_documents(
    batches: Iterator[pa.RecordBatch], shared: WorkerLocal
) -> Iterator[list]:
    store = shared.value
    for (shard_id,), batch in split_batches_by_key(batches, "shard"):
        filename, shard_offset = store.shards[shard_id]
        with _open_input(store.root, filename) as shard:
            for row_slice in slice_by_size(batch["n_tokens"].to_numpy()):
                offsets, sizes = (
                    batch["offset"][row_slice].to_numpy(),
                    batch["n_tokens"][row_slice].to_numpy(),
                )
                bounds = sizes_to_bounds(sizes)
                contiguous_ranges = pairwise(
                    [*np.flatnonzero(run_starts(offsets - bounds[:-1])), len(sizes)]
                )
                ids = [
                    _read_array(
                        shard,
                        np.dtype(store.id_type),
                        offsets[start],
                        bounds[end] - bounds[start],
                    )
                    for start, end in contiguous_ranges
                ]
                packed_ids = RaggedArray(
                    np.concatenate(ids, dtype=ID_TYPE), bounds
                ).as_binary()
                yield [
                    batch["doc_id"][row_slice],
                    shard_offset + offsets,
                    sizes,
                    packed_ids,
                ]


def _entries_offset(num_slots: int) -> int:
    return bucket_count(num_slots) * PILOT_TYPE.itemsize


def _read_array(
    file: pa.NativeFile, kind: np.dtype, start: int, count: int, base_offset: int = 0
) -> np.ndarray:
    """Read ``count`` items from index ``start`` of the array at byte ``base_offset``. Raises on a truncated file."""
    return np.frombuffer(
        file.read_at(
            int(count) * kind.itemsize, base_offset + int(start) * kind.itemsize
        ),
        kind,
        count,
    )


def _open_input(root: str, filename: str) -> pa.NativeFile:
    filesystem, base_path = _resolve_filesystem(root)
    return filesystem.open_input_file(f"{base_path}/{filename}")


def _open_output(root: str, filename: str) -> pa.NativeFile:
    filesystem, base_path = _resolve_filesystem(root)
    filesystem.create_dir(f"{base_path}/{filename.partition('/')[0]}")
    return filesystem.open_output_stream(f"{base_path}/{filename}", compression=None)


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root if ":/" in root else os.path.abspath(root))
