"""Estimate the price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import normalize_product
from tillbook.operators.invoices import is_sale


def price_elasticity(ledger: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a log-log least squares regression of units on price for each product's raw sales, excluding refunds.

    A product needs at least ``min_lines`` lines, two distinct prices and two distinct quantities. The
    fit is a plain aggregation, so each task shuffles only a few moments per product.
    """
    sales = normalize_product(ledger.filter(is_sale() & F.col("product").isNotNull()))
    log_sales = sales.withColumns({"y": F.ln("units"), "x": F.ln("unit_price")})
    fits = log_sales.groupBy("product").agg(
        F.count("*").alias("line_count"),
        F.regr_slope("y", "x").alias("elasticity"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r_squared"),
        (
            (F.min("unit_price") < F.max("unit_price"))
            & (F.min("units") < F.max("units"))
        ).alias("varies"),
    )
    return fits.filter((F.col("line_count") >= min_lines) & F.col("varies")).drop(
        "varies"
    )
