"""Helpers for building test DataFrames and comparing results."""

import math
import re
import tempfile
import unicodedata
import uuid
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.operators.joins import BROADCAST_LIMIT_SETTING
from tillbook.sources.tables import TABLE_SCHEMAS

HEADER = "invoice_id,product,invoice_date,unit_price,unit_cost,units"

# Force large-data code paths on small inputs: multiple partitions and no size-based broadcast joins.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_TEMP_DIR = tempfile.TemporaryDirectory(prefix="tillbook-tests-")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(schema, records):
    """Build an Arrow table from tuples in schema order or dicts (nulls optional). ``schema`` is DDL or a table name."""
    fields = (
        field.split() for field in re.split(", ", TABLE_SCHEMAS.get(schema, schema))
    )
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in records
    ]
    return pa.Table.from_pylist(dicts, arrow_schema)


def create_df(spark, schema, records):
    """Create a Parquet-backed DataFrame, so Spark runs the same generated code as it does for real tables."""
    path = f"{_TEMP_DIR.name}/{uuid.uuid4().hex}.parquet"
    table = arrow_table(schema, records)
    pq.write_table(table, path)
    return spark.read.schema(
        from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    ).parquet(path)


def to_decimal(amount):
    return None if amount is None else Decimal(str(amount))


def line(
    product="polo", price=10, cost=4, units=1, day="2023-01-02", invoice="T-1", **other
):
    defaults = {"shop_id": 1, "received_at": datetime(2023, 1, 2, 12)}
    amounts = {
        "unit_price": to_decimal(price),
        "unit_cost": to_decimal(cost),
        "units": units,
    }
    return {
        "invoice_id": invoice,
        "product": product,
        "invoice_date": day,
        **amounts,
        **defaults,
        **other,
    }


def with_line_ids(lines):
    return [{"line_id": line_id, **record} for line_id, record in enumerate(lines, 1)]


def ledger(spark, lines):
    return create_df(spark, "invoice_lines", with_line_ids(lines))


def reference_normalize_name(name):
    """Normalize a name to trimmed, lowercase ASCII (pure-Python reference implementation)."""
    if name is None:
        return None
    return (
        re.sub(r"[^\x00-\x7f]", "", unicodedata.normalize("NFKD", name)).lower().strip()
    )


def rows(result, *columns):
    return [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]


def evaluate(spark, kind, values, column_fn):
    """Apply a single-column function to a list of values and collect the results."""
    df = create_df(spark, f"value {kind}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(df["value"])).collect()]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. Floats use a 1e-9 tolerance; other values must match exactly."""

    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)], repr(row)

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def assert_matches_sql(result, query, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert_same_rows(rows(result), expected.fetchall())


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


def rows_scanned(result):
    """Execute the query and return the total number of rows output by its file scans."""
    query_execution = result._jdf.queryExecution()
    query_execution.toRdd().count()
    scans = query_execution.executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that is incremented on every row read."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_row():
        counter.add(1)
        return True

    return df.where(F.udf(count_row, "boolean").asNondeterministic()()), counter


@contextmanager
def results_of(owner, name):
    """Spy on a function or method, capturing its return values while the context is active."""
    results, original_fn = [], getattr(owner, name)

    def spy(*args, **kwargs):
        results.append(original_fn(*args, **kwargs))
        return results[-1]

    with mock.patch.object(owner, name, spy):
        yield results


# A small ledger whose expected reports were calculated by hand.
SMALL_LEDGER = [
    line("Pantalón", 80, 50, 2, "2023-01-01", "T01"),
    line("Pantalon", 60, 20, 5, "2023-01-02", "T02"),
    line(" Blusa", 40, 10, 3, "2023-01-03", "T03"),
    line("blusa", 30, 20, 4, "2023-01-09", "T04"),
    line("Vestido", 80, 90, 1, "2023-01-10", "T05"),
    line("Falda", 50, 30, 6, "2023-01-23", "T06"),
    line("Camisa", 100, 71, 7, "2023-01-25", "T07"),
    line("Falda", -50, 0, -6, "2023-01-23", "T06"),
    line("Chaqueta", 90, 45, 2, "2024-01-02", "T08"),
]
