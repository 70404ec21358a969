"""Full-refresh jobs that rebuild a table under a ``root`` directory, overwriting the previous output."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start, parse_iso
from tillbook.functions.numbers import total
from tillbook.operators.approximate import build_monthly_sketches, sample_purchases
from tillbook.operators.cleaning import clean_sales
from tillbook.operators.totals import aggregate_totals
from tillbook.schema import CLEAN_LINE_SCHEMA, conform_to_schema
from tillbook.session import run_concurrently
from tillbook.sources.csv_ledger import rejects
from tillbook.storage.exports import export_table, read_export


def store_clean_ledger(ledger: DataFrame, root: str, strict: bool = False) -> DataFrame:
    """Clean a raw ledger, write it to the ``clean_ledger`` table and return that table.

    Lines with an unparseable date are kept with a null date and also written unchanged to
    ``unreadable_dates``. With ``strict``, such a line fails the job before any table is written.
    """
    raw_date = F.col("invoice_date")
    is_string = dict(ledger.dtypes)["invoice_date"] == "string"
    invalid_lines = ledger.filter(
        raw_date.isNotNull() & parse_iso(raw_date).isNull()
        if is_string
        else F.lit(False)
    )
    if strict and (invalid_row := invalid_lines.select(raw_date).first()):
        raise ValueError(f"Unreadable invoice date: {invalid_row.invoice_date!r}")

    tables = {"clean_ledger": clean_sales(ledger), "unreadable_dates": invalid_lines}
    writes = [partial(_replace, df, root, table) for table, df in tables.items()]
    return run_concurrently(ledger.sparkSession, writes)[0]


def store_quarantine(records: DataFrame, root: str) -> DataFrame:
    """Write the parsed CSV records that were rejected to the ``quarantine`` table and return that table."""
    return _replace(rejects(records), root, "quarantine")


def store_sampled_ledger(
    ledger: DataFrame, root: str, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample whole purchases, write their cleaned lines to ``sampled_ledger`` and return that table."""
    return _replace(
        clean_sales(sample_purchases(ledger, rate, seed)), root, "sampled_ledger"
    )


def store_monthly_sketches(lines: DataFrame, root: str) -> DataFrame:
    """Write distinct-count sketches of the cleaned lines to ``monthly_sketches`` and return that table."""
    return _replace(build_monthly_sketches(lines), root, "monthly_sketches")


def store_consolidated_ledger(ledgers: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Union cleaned ledgers, write them to ``consolidated_ledger`` and return that table.

    The ``origin`` column holds the source ledger's key in ``ledgers``. Lines are not filtered or deduplicated.
    """
    tagged_ledgers = (
        lines.withColumn("origin", F.lit(origin)) for origin, lines in ledgers.items()
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_ledgers
    )
    shop_ddl = "shop_id bigint, " if "shop_id" in combined.columns else ""
    return _replace(
        conform_to_schema(combined, f"origin string, {shop_ddl}{CLEAN_LINE_SCHEMA}"),
        root,
        "consolidated_ledger",
    )


def compute_control_totals(consolidated: DataFrame) -> DataFrame:
    """Compute control totals per origin and month for reconciliation against each source system."""
    product_totals = aggregate_totals(
        consolidated, "origin", "product", month_start=month_start("sale_day")
    )
    return product_totals.groupBy("origin", "month_start").agg(
        total("line_count").alias("line_count"),
        F.count("product").alias("product_count"),
        *(total(name).alias(name) for name in ("units", "sales", "profit")),
    )


def _replace(rows: DataFrame, root: str, table: str) -> DataFrame:
    path = f"{root}/{table}"
    export_table(rows, path, replace=True)
    return read_export(rows.sparkSession, path, rows.schema)
