"""Numeric column helpers for casting, summing, dividing and rounding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def to_money(amount: Column, scale: int = 2) -> Column:
    """Cast to decimal, rounding half away from zero. NaN, infinity and out-of-range values become null."""
    return amount.try_cast(DecimalType(18, scale))


def to_units(quantity: Column) -> Column:
    """Truncate to an integer. NaN, infinity and out-of-range values become null."""
    return quantity.try_cast("long")


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null when the denominator is 0."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def growth_pct(change: Column, previous: Column) -> Column:
    """Return ``change`` as a percentage of ``previous``.

    Return 0 if ``change`` is 0 or ``previous`` is null, and signed infinity for a nonzero change from 0.
    """
    return (
        F.when(previous.isNull() | (change == 0), 0.0)
        .when(previous == 0, F.signum(change) * float("inf"))
        .otherwise(safe_divide(100 * _as_double(change), previous))
    )


def round_scaled(value: Column) -> Column:
    """Round to two decimal places by scaling, rounding half to even and scaling back: 2.675 becomes 2.68."""
    return F.rint(value * 100) / 100


def round_binary(value: Column) -> Column:
    """Round a double's exact binary value to two decimal places: 2.675 becomes 2.67."""
    return F.call_function("format_number", _as_double(value), F.lit("0.00")).cast(
        "double"
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, as the final step before presenting results."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: _as_double(name) for name in decimal_columns})


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
