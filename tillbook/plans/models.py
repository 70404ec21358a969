"""Queries that fit a model to the ledger. Where a cutoff date applies, later data is held out for testing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.models import costs, elasticity, entry_errors, forecast, garments, seasons
from tillbook.operators.cleaning import clean_sales
from tillbook.operators.totals import spelling_totals
from tillbook.plans import sql_fragments as sql
from tillbook.sources.tables import read_ledger, read_table

FIRST_FORECAST_WEEK = date(2022, 11, 7)
LEARN_LABELS_BEFORE = date(2022, 5, 1)
LEARN_COSTS_BEFORE = date(2022, 10, 1)


def forecast_weekly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's units for the last eight weeks of 2022, alongside the actuals."""
    return forecast.forecast_weekly_units(
        clean_sales(read_ledger(spark, data_dir)), FIRST_FORECAST_WEEK
    )


def classify_product_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as upper- or lower-body clothing, both or neither, training on manual labels."""
    labels = read_table(spark, data_dir, "product_labels")
    return garments.classify_product_segment(
        spelling_totals(read_ledger(spark, data_dir)), labels, LEARN_LABELS_BEFORE
    )


def estimate_missing_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid unit costs, and predict costs on holdout lines for validation."""
    return cast_decimals_to_double(
        costs.estimate_missing_costs(read_ledger(spark, data_dir), LEARN_COSTS_BEFORE)
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand."""
    return elasticity.price_elasticity(read_ledger(spark, data_dir))


PRICE_ELASTICITY_SQL = f"""
WITH {sql.LINES_CTE}, logs AS (
    SELECT *, ln(units) AS y, ln(unit_price) AS x
    FROM lines WHERE raw_price > 0 AND raw_units > 0 AND product IS NOT NULL)
SELECT product, count(*) AS line_count, regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept,
       corr(y, x) ** 2 AS r_squared
FROM logs GROUP BY product HAVING count(*) >= 30 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT units) > 1"""


def cluster_product_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four groups by sales seasonality."""
    return seasons.cluster_product_seasons(read_ledger(spark, data_dir))


def detect_entry_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines most likely to have a mistyped price, cost, quantity or date, most anomalous first."""
    return entry_errors.detect_entry_errors(read_ledger(spark, data_dir))
