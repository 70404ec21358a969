"""Approximate queries that trade accuracy for bounded memory or less computation."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.ledgers import store_monthly_sketches, store_sampled_ledger
from tillbook.operators import approximate
from tillbook.operators.cleaning import clean_sales
from tillbook.sources.tables import read_ledger
from tillbook.storage.scratch import new_scratch_path


def approx_invoice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoice and product counts per shop and month, with rollups, from stored sketches."""
    sketches = store_monthly_sketches(
        clean_sales(read_ledger(spark, data_dir)), new_scratch_path(spark, "sketches")
    )
    return approximate.approx_invoice_counts(sketches)


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each product's sale values to show skew the mean hides."""
    return approximate.approx_sale_quantiles(clean_sales(read_ledger(spark, data_dir)))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (products on at least 0.5% of lines) using bounded memory."""
    return approximate.approx_best_sellers(clean_sales(read_ledger(spark, data_dir)))


def sampled_sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly sales and their standard error from a stored, deterministic 10% sample of purchases."""
    sample = store_sampled_ledger(
        read_ledger(spark, data_dir), new_scratch_path(spark, "sample")
    )
    return approximate.estimate_monthly_sales(sample)
