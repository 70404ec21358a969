"""Row-level ledger cleaning. No step shuffles, and every step supports streaming DataFrames."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook.functions.dates import parse_first_matching_format, parse_iso
from tillbook.functions.text import fold_name
from tillbook.schema import sql_name

NEGATIVE_POLICIES = ("abs", "drop")


def normalize_product(ledger: DataFrame) -> DataFrame:
    """Normalize ``product`` so that names match regardless of case, accents and surrounding whitespace."""
    return ledger.withColumn("product", _normalized_product())


@cache
def _normalized_product() -> Column:
    return fold_name(F.col("product"))


def parse_invoice_date(
    ledger: DataFrame, formats: Sequence[str] | None = None, strict: bool = False
) -> DataFrame:
    """Parse ``invoice_date`` as ``timestamp_ntz`` using the first matching format (default: ISO).

    An unparseable value becomes null or, with ``strict``, fails the job with an error that includes the value.
    """
    raw_date = F.col("invoice_date")
    if not isinstance(ledger.schema["invoice_date"].dataType, StringType):
        return ledger.withColumn("invoice_date", raw_date.cast("timestamp_ntz"))

    parsed = (
        parse_first_matching_format(raw_date, formats)
        if formats
        else parse_iso(raw_date)
    )
    if strict:
        parse_error = F.raise_error(
            F.format_string("Unreadable invoice date: '%s'", raw_date)
        )
        parsed = F.when(raw_date.isNotNull(), F.coalesce(parsed, parse_error))
    return ledger.withColumn("invoice_date", parsed)


def is_negative() -> Column:
    """Return whether a raw line has a negative price or quantity. Nulls are treated as non-negative."""
    return F.coalesce((F.col("unit_price") < 0) | (F.col("units") < 0), F.lit(False))


def fix_negatives(ledger: DataFrame, policy: str = "abs") -> DataFrame:
    """Make negative prices and quantities positive (``"abs"``), or remove their lines (``"drop"``).

    With ``"abs"``, a refund counts as an additional sale. The cost keeps its sign under both policies.
    """
    if policy == "abs":
        return ledger.withColumns(
            {"unit_price": F.abs("unit_price"), "units": F.abs("units")}
        )
    if policy == "drop":
        price, units = F.col("unit_price"), F.col("units")
        return ledger.filter(
            (price.isNull() | (price >= 0)) & (units.isNull() | (units >= 0))
        )
    raise ValueError(
        f"Unknown policy {policy!r}: choose from {', '.join(NEGATIVE_POLICIES)}"
    )


def add_line_total(ledger: DataFrame) -> DataFrame:
    """Add ``line_total``, the unit price times the quantity, without rounding."""
    return ledger.withColumn("line_total", F.col("unit_price") * F.col("units"))


def add_line_profit(ledger: DataFrame) -> DataFrame:
    """Add ``unit_profit`` and ``line_profit``, which are negative for a sale below cost."""
    unit_profit = F.col("unit_price") - F.col("unit_cost")
    return ledger.withColumns(
        {"unit_profit": unit_profit, "line_profit": unit_profit * F.col("units")}
    )


def clean_numbers_and_dates(
    ledger: DataFrame,
    negatives: str = "abs",
    date_formats: Sequence[str] | None = None,
    strict_dates: bool = False,
) -> DataFrame:
    """Apply every `clean_sales` step except name normalization, which aggregations run later on fewer rows."""
    return (
        ledger.transform(parse_invoice_date, date_formats, strict_dates)
        .transform(fix_negatives, negatives)
        .transform(add_line_total)
        .transform(add_line_profit)
    )


def clean_sales(
    ledger: DataFrame,
    negatives: str = "abs",
    date_formats: Sequence[str] | None = None,
    strict_dates: bool = False,
) -> DataFrame:
    """Normalize product names, parse dates, handle negative values and add line totals and profit.

    With the defaults, cleaning is idempotent, drops no lines and preserves nulls.
    """
    return normalize_product(
        clean_numbers_and_dates(ledger, negatives, date_formats, strict_dates)
    )


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not re-evaluate expensive ``columns``.

    Spark pushes a filter below a projection by inlining the projected expression. It does not
    push a filter below a generator, so the columns are passed through a single-row generator.
    """
    columns_sql = ", ".join(map(sql_name, columns))
    with_barrier = df.selectExpr(
        f"* EXCEPT ({columns_sql})", f"inline(array(struct({columns_sql})))"
    )
    return with_barrier.selectExpr(*map(sql_name, df.columns))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the cleaned ``columns``."""
    return add_pushdown_barrier(df, *columns).dropna(subset=columns)
