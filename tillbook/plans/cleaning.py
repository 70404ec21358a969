"""Queries that map ledgers to the standard schema and clean them."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import LEGACY_DATE_FORMATS
from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.jobs.ledgers import store_clean_ledger
from tillbook.operators import cleaning, date_texts, segments
from tillbook.operators.naming import find_spelling_variants
from tillbook.operators.totals import normalize_product_names
from tillbook.plans import sql_fragments as sql
from tillbook.sources import binding
from tillbook.sources.tables import read_ledger, read_table
from tillbook.storage.scratch import new_scratch_path


def bind_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the legacy ledger to the standard column names and types without cleaning it."""
    return cast_decimals_to_double(
        binding.bind_sales(read_table(spark, data_dir, "legacy_ledger"))
    )


BIND_SALES_SQL = f"""
SELECT num_factura AS invoice_id, producto AS product, fecha_factura AS invoice_date,
       {sql.round_to_cents("precio_venta")}::DOUBLE AS unit_price, {sql.round_to_cents("precio_coste")}::DOUBLE AS unit_cost,
       unidades_vendidas::BIGINT AS units
FROM legacy_ledger"""


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the ledger, write it to a table and read it back."""
    clean_ledger = store_clean_ledger(
        read_ledger(spark, data_dir), new_scratch_path(spark, "clean")
    )
    base_cols = ["product", "invoice_date", "unit_price", "unit_cost", "units"]
    derived_cols = ["line_total", "unit_profit", "line_profit"]
    return cast_decimals_to_double(
        clean_ledger.select(
            "line_id", "invoice_id", "shop_id", *base_cols, *derived_cols
        )
    )


CLEAN_SALES_SQL = f"""
WITH {sql.LINES_CTE}
SELECT line_id, invoice_id, shop_id, product, invoice_date,
       unit_price::DOUBLE AS unit_price, unit_cost::DOUBLE AS unit_cost, units, line_total::DOUBLE AS line_total,
       (unit_price - unit_cost)::DOUBLE AS unit_profit, line_profit::DOUBLE AS line_profit
FROM lines"""


def normalize_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw spellings that normalize to each product name."""
    return find_spelling_variants(read_ledger(spark, data_dir))


NORMALIZE_PRODUCT_SQL = f"""
WITH {sql.LINES_CTE}
SELECT raw_product, product, count(*) AS line_count, count(*) OVER (PARTITION BY product) AS spellings
FROM lines GROUP BY raw_product, product"""


def parse_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each legacy date string with the first known format that matches."""
    ledger = binding.bind_sales(read_table(spark, data_dir, "legacy_ledger"))
    return date_texts.date_format_report(ledger, LEGACY_DATE_FORMATS)


_FITS = " ".join(
    f"WHEN {sql.parse_date('raw_date', fmt)} IS NOT NULL THEN '{fmt}'"
    for fmt in LEGACY_DATE_FORMATS
)

PARSE_INVOICE_DATE_SQL = f"""
SELECT raw_date, {sql.parse_any_date("raw_date", LEGACY_DATE_FORMATS)} AS invoice_date,
       CASE {_FITS} END AS date_format, line_count
FROM (SELECT fecha_factura AS raw_date, count(*) AS line_count FROM legacy_ledger GROUP BY ALL)"""


def guess_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse legacy date strings without a format list by inferring each till's date conventions."""
    return date_texts.guess_invoice_dates(
        binding.bind_sales(read_table(spark, data_dir, "legacy_ledger"))
    )


def fix_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's amounts with prices and quantities converted to absolute values."""
    lines = cleaning.fix_negatives(read_ledger(spark, data_dir))
    return cast_decimals_to_double(
        lines.select("line_id", "unit_price", "unit_cost", "units")
    )


FIX_NEGATIVES_SQL = """
SELECT line_id, abs(unit_price)::DOUBLE AS unit_price, unit_cost::DOUBLE AS unit_cost, abs(units) AS units
FROM invoice_lines"""


def add_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's total from its absolute price and quantity."""
    lines = cleaning.add_line_total(
        cleaning.fix_negatives(read_ledger(spark, data_dir))
    )
    return cast_decimals_to_double(
        lines.select("line_id", "unit_price", "units", "line_total")
    )


ADD_LINE_TOTAL_SQL = """
SELECT line_id, abs(unit_price)::DOUBLE AS unit_price, abs(units) AS units,
       abs(unit_price * units)::DOUBLE AS line_total
FROM invoice_lines"""


def add_line_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's unit and total profit using its absolute price and quantity."""
    lines = cleaning.add_line_profit(
        cleaning.fix_negatives(read_ledger(spark, data_dir))
    )
    return cast_decimals_to_double(
        lines.select("line_id", "unit_profit", "line_profit")
    )


ADD_LINE_PROFIT_SQL = """
SELECT line_id, (abs(unit_price) - unit_cost)::DOUBLE AS unit_profit,
       ((abs(unit_price) - unit_cost) * abs(units))::DOUBLE AS line_profit
FROM invoice_lines"""


def drop_negative_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the ledger, dropping lines with a negative price or quantity instead of correcting them."""
    lines = cleaning.clean_sales(read_ledger(spark, data_dir), negatives="drop")
    return cast_decimals_to_double(
        lines.select(
            "line_id", "product", "unit_price", "unit_cost", "units", "line_total"
        )
    )


DROP_NEGATIVE_LINES_SQL = f"""
WITH {sql.LINES_CTE}
SELECT line_id, product, unit_price::DOUBLE AS unit_price, unit_cost::DOUBLE AS unit_cost, units,
       line_total::DOUBLE AS line_total
FROM lines WHERE NOT negative"""


def filter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union two selections: one including trousers, skirts and dresses, and one excluding trousers and skirts."""
    cleaned = cleaning.clean_numbers_and_dates(read_ledger(spark, data_dir))
    lines = normalize_product_names(cleaned.select("line_id", "product", "line_total"))
    included = segments.filter_products(lines, ("pantalon", "falda", "vestido"))
    excluded = segments.filter_products(lines, ("pantalon", "falda"), exclude=True)
    return cast_decimals_to_double(
        included.selectExpr("'include' AS selection", "*").union(
            excluded.selectExpr("'exclude'", "*")
        )
    )


FILTER_PRODUCTS_SQL = f"""
WITH {sql.LINES_CTE}, {sql.CLOTHING_LINES_CTE}
SELECT if(segment = 'lower', 'include', 'exclude') AS selection, line_id, product, line_total::DOUBLE AS line_total
FROM clothing_lines"""
