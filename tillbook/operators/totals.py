"""Totals: the additive measures from which every report is computed.

Totals at a fine grain roll up to any coarser grain, and a cleaned line is the finest grain. A report
therefore gives the same result from cleaned lines, `spelling_totals`, a stored daily summary or
streaming state. Spark prunes the measures that a report does not use.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import (
    clean_numbers_and_dates,
    add_pushdown_barrier,
    normalize_product,
    filter_not_null,
)

# Maps each additive measure to its storage type and its SQL expression for one cleaned line.
_ADDITIVE_MEASURE_SPECS = {
    "line_count": ("bigint", "1L"),
    "price_count": ("bigint", "bigint(unit_price IS NOT NULL)"),
    "cost_count": ("bigint", "bigint(unit_cost IS NOT NULL)"),
    "price_sum": ("decimal(38,2)", "unit_price"),
    "cost_sum": ("decimal(38,2)", "unit_cost"),
    "units": ("bigint", "units"),
    "sales": ("decimal(38,2)", "line_total"),
    "profit": ("decimal(38,2)", "line_profit"),
    "cost_of_sales": ("decimal(38,2)", "unit_cost * units"),
}

ADDITIVE_MEASURES = tuple(_ADDITIVE_MEASURE_SPECS)
MEASURES_SCHEMA = ", ".join(
    [
        *(f"{name} {dtype}" for name, (dtype, _) in _ADDITIVE_MEASURE_SPECS.items()),
        "first_line_id bigint",
    ]
)


def is_totals(sales: DataFrame) -> bool:
    return "line_count" in sales.columns


def as_totals(sales: DataFrame) -> DataFrame:
    """Add the measure columns and ``sale_day`` to cleaned lines. Totals are returned unchanged."""
    if is_totals(sales):
        return sales
    if "line_profit" not in sales.columns:
        raise ValueError(
            "Expected cleaned lines or totals: pass the ledger through clean_sales first"
        )
    return sales.withColumns(_line_measures("line_id" in sales.columns))


@cache
def _line_measures(has_line_id: bool) -> dict[str, Column]:
    measures = {name: expr for name, (_, expr) in _ADDITIVE_MEASURE_SPECS.items()}
    measures |= {
        "first_line_id": "line_id" if has_line_id else "bigint(NULL)",
        "sale_day": "date(invoice_date)",
    }
    return {name: F.expr(expr) for name, expr in measures.items()}


@cache
def merged_measures(only_where: str | None = None) -> tuple[Column, ...]:
    """Return the aggregate expressions that merge totals, optionally filtered by a SQL predicate.

    Sums are exact, ignore nulls and are 0 for empty input.
    """
    filter_clause = f"FILTER (WHERE {only_where})" if only_where else ""
    sums = (
        F.expr(f"coalesce(sum({name}) {filter_clause}, 0) AS {name}")
        for name in ADDITIVE_MEASURES
    )
    return *sums, F.expr(f"min(first_line_id) {filter_clause} AS first_line_id")


def aggregate_totals(sales: DataFrame, *keys: str, **derived_keys: Column) -> DataFrame:
    """Aggregate cleaned lines or finer-grained totals to one row per key. Null keys form their own groups."""
    derived_cols = [expr.alias(name) for name, expr in derived_keys.items()]
    return as_totals(sales).groupBy(*keys, *derived_cols).agg(*merged_measures())


def filter_dated_totals(sales: DataFrame) -> DataFrame:
    """Convert ``sales`` to totals if needed and keep the rows with a valid ``sale_day``."""
    return filter_not_null(as_totals(sales), "sale_day")


def merge_totals(existing: DataFrame, incoming: DataFrame, *keys: str) -> DataFrame:
    """Merge stored totals with incoming cleaned lines or totals."""
    return aggregate_totals(
        existing.unionByName(as_totals(incoming).select(existing.columns)), *keys
    )


def negate_totals(sales: DataFrame) -> DataFrame:
    """Negate the additive measures, so that merging the result retracts these lines."""
    return as_totals(sales).withColumns(
        {name: -F.col(name) for name in ADDITIVE_MEASURES}
    )


def normalize_product_names(df: DataFrame) -> DataFrame:
    """Normalize ``product`` behind a barrier, so predicate pushdown cannot copy the expression into an earlier step."""
    return add_pushdown_barrier(normalize_product(df), "product")


def spelling_totals(ledger: DataFrame, *keys: str) -> DataFrame:
    """Clean a raw ledger and aggregate it per raw spelling, labelling each row with its normalized ``product``.

    Name normalization is the most expensive cleaning step. Running it once per spelling instead of
    once per line makes this the fastest input for the product reports.
    """
    return normalize_product_names(
        aggregate_totals(clean_numbers_and_dates(ledger), "product", *keys)
    )


def aggregate_by_product(
    ledger: DataFrame, *keys: str, **measures: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Aggregate lines with raw names by normalized product, normalizing once per spelling.

    Each measure is an aggregate function and its input column. The function must be able to merge
    its own partial results, as sum, min and max can.
    """
    totals_by_spelling = ledger.groupBy("product", *keys).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in measures.items())
    )
    return (
        normalize_product_names(totals_by_spelling)
        .groupBy("product", *keys)
        .agg(
            *(
                agg_func(F.col(name)).alias(name)
                for name, (agg_func, _) in measures.items()
            )
        )
    )
