"""Map arbitrary tables to the standard ledger column names and types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tillbook.functions.numbers import to_money, to_units
from tillbook.operators.cleaning import clean_sales
from tillbook.operators.totals import as_totals
from tillbook.schema import LEDGER_COLUMNS, SPANISH_NAMES, sql_name


def bind_sales(
    df: DataFrame,
    columns: Mapping[str, str | None] | None = None,
    keep: Sequence[str] = (),
    money_scale: int = 2,
) -> DataFrame:
    """Select and cast the six ledger columns from ``df`` without cleaning their values.

    ``columns`` maps a standard name to a source column, or to None to fill an absent column with
    nulls. Unmapped columns are resolved by their English or Spanish name. ``keep`` lists extra
    columns to pass through. Monetary amounts are rounded to ``money_scale`` decimal places, and
    non-numeric, non-finite or out-of-range amounts become null.

    Raises:
        ValueError: If required columns are missing. The message lists all of them.
    """
    sources = _resolve_source_columns(df, columns or {})
    select_exprs = (
        f"{'NULL' if source is None else sql_name(source)} AS {name}"
        for name, source in sources.items()
    )
    mapped_df = df.selectExpr(*map(sql_name, keep), *select_exprs)
    is_temporal = isinstance(
        mapped_df.schema["invoice_date"].dataType,
        DateType | TimestampType | TimestampNTZType,
    )
    return mapped_df.withColumns(
        {
            "invoice_id": F.col("invoice_id").cast("string"),
            "product": F.col("product").cast("string"),
            "invoice_date": F.col("invoice_date").cast(
                "timestamp_ntz" if is_temporal else "string"
            ),
            "unit_price": to_money(F.col("unit_price"), money_scale),
            "unit_cost": to_money(F.col("unit_cost"), money_scale),
            "units": to_units(F.col("units")),
        }
    )


def compute_warehouse_totals(
    order_lines_df: DataFrame, parts_df: DataFrame
) -> DataFrame:
    """Compute product report totals from warehouse order lines and parts, neither of which has cost data.

    Name and price are constant per part, so order lines are pre-aggregated before the join.
    """
    part_totals_df = order_lines_df.groupBy(F.col("l_partkey").alias("p_partkey")).agg(
        F.count("*").alias("lines"),
        F.sum(F.abs(to_units(F.col("l_quantity")))).alias("quantity"),
    )
    columns = {"product": "p_name", "unit_price": "p_retailprice", "units": "quantity"}
    null_columns = dict.fromkeys(("invoice_id", "invoice_date", "unit_cost"))
    mapped_df = bind_sales(
        part_totals_df.join(parts_df, "p_partkey", "left"),
        columns | null_columns,
        keep=["lines"],
    )
    weighted_totals = {
        name: F.col(name) * F.col("lines")
        for name in ("line_count", "price_count", "price_sum")
    }
    return as_totals(clean_sales(mapped_df)).withColumns(weighted_totals)


def _resolve_source_columns(
    df: DataFrame, columns: Mapping[str, str | None]
) -> dict[str, str | None]:
    if unknown := sorted(set(columns) - set(LEDGER_COLUMNS)):
        raise ValueError(f"Not ledger columns: {', '.join(unknown)}")

    available = {None, *df.columns}
    sources, missing = {}, []
    for name in LEDGER_COLUMNS:
        candidates = [columns[name]] if name in columns else [name, SPANISH_NAMES[name]]
        if matches := [candidate for candidate in candidates if candidate in available]:
            sources[name] = matches[0]
        else:
            missing.append(f"{name} (looked for {' or '.join(candidates)})")
    if missing:
        raise ValueError(f"The table lacks required columns: {'; '.join(missing)}")
    return sources
