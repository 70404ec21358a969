"""Helpers for running vectorized code on size-bounded batches of text in Spark tasks."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import sizes_to_bounds, run_starts

SLICE_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Pickle this subpackage by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


class WorkerLocal:
    """A value built lazily from a broadcast factory, once per Python worker, and cached across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], object]):
        self._cell = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    @property
    def value(self):
        cache = self._cell.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["build"])()
        return cache["value"]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into consecutive slices, each exceeding ``limit`` by at most the size of its last row."""
    starts = np.flatnonzero(run_starts(sizes_to_bounds(sizes)[:-1] // limit))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `SLICE_BYTES` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(pc.binary_length(batch["text"]).to_numpy())
        )


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever one of the integer ``keys`` changes, yielding (key values, batch slice) pairs."""
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        starts = np.flatnonzero(
            np.logical_or.reduce([run_starts(column) for column in columns])
        )
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield tuple(column[start].item() for column in columns), batch[start:end]


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. Input must be sorted by ``keys``, and the caller must keep groups small."""
    for _, group in groupby(
        split_batches_by_key(batches, *keys), lambda keyed_batch: keyed_batch[0]
    ):
        yield pa.concat_batches([batch for _, batch in group])


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield lists of columns in ``schema`` order."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def with_text_results(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to ``text``, replacing any with the same names."""
    _limit_arrow_batch_size(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def text_results(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts[row_slice]), arrow_schema)
            for row_slice in slice_by_size(pc.binary_length(texts).to_numpy())
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Wrap the UDF in a generator so that filtering on the new columns cannot make Spark evaluate it twice.
    return docs.drop(*result_type.names).select(
        "*", F.inline(F.array(text_results(sanitized_text())))
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. Spark defaults to 64 MB, and a task holds several copies."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, 4 * SLICE_BYTES)


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), schema=arrow_schema)
