"""Bounded-memory approximations for when exact aggregation of the cleaned lines is too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.numbers import total
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.totals import filter_dated_totals

# 2^14 registers: a sketch of at most 16 KB, with a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2000
_FINAL_MERGE_SKETCHES = 256
_SAMPLING_BUCKETS = 1_000_000


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and mergeable HyperLogLog sketches of invoices and products per shop and month."""
    return (
        filter_dated_totals(lines)
        .groupBy("shop_id", month_start("sale_day").alias("month_start"))
        .agg(
            F.count("*").alias("line_count"),
            _build_hll_sketch("invoice_id").alias("invoice_sketch"),
            _build_hll_sketch("product").alias("product_sketch"),
        )
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_BITS
    )


def approx_invoice_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct invoices and products over a cube of shop and month from `build_monthly_sketches` output."""
    grain = F.get(
        F.lit(["shop_month", "shop", "month", "total"]), F.grouping_id().cast("int")
    )
    counts = sketches.cube("shop_id", "month_start").agg(
        grain.alias("grain"),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("invoice_sketch")).alias("invoices"),
        F.hll_sketch_estimate(F.hll_union_agg("product_sketch")).alias("products"),
    )
    return counts.select(
        "grain", "shop_id", "month_start", "line_count", "invoices", "products"
    )


def approx_sale_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of each product's line totals, with a rank error of at most 0.05%."""
    line_values = lines.dropna(subset=["unit_price", "units"]).withColumn(
        "value", F.col("line_total").cast("double")
    )
    product_quantiles = line_values.groupBy("product").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx(
            "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    quantile_columns = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return product_quantiles.select("product", "value_count", *quantile_columns)


def approx_best_sellers(
    lines: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all products on at least ``min_share`` of the lines, and none below ``min_share - tolerance``.

    Each task builds one fixed-size frequent-items sketch. The sketches are merged in two stages
    so that no task receives them all. A sketch tracking ``n`` items has an error below 3.5 / ``n``.
    """
    threshold = min_share - tolerance / 2
    max_tracked = int(7 / tolerance)
    top_k = int(1 / (min_share - tolerance)) + 1
    sketches = (
        filter_not_null(lines, "product")
        .withColumn("merge_group", F.spark_partition_id() % _FINAL_MERGE_SKETCHES)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(product, {max_tracked})").alias("sketch"),
            F.count("*").alias("lines"),
        )
        # Group by a constant because Spark cannot combine sketches on an empty partition.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("lines").alias("total_lines"),
        )
    )
    top_products = sketches.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {min(top_k, max_tracked)})) AS (product, approx_lines)",
        "total_lines",
    )
    return top_products.filter(
        F.col("approx_lines") >= threshold * F.col("total_lines")
    )


def sample_purchases(ledger: DataFrame, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample whole purchases with probability ``rate``. A line without an invoice counts as its own purchase.

    Sampling hashes the purchase key, so it is deterministic across runs and for late-arriving lines.
    """
    bucket = F.pmod(
        F.xxhash64("invoice_id", _uninvoiced_line_id(), F.lit(seed)),
        F.lit(_SAMPLING_BUCKETS),
    )
    return ledger.filter(bucket < round(rate * _SAMPLING_BUCKETS))


def estimate_monthly_sales(sample: DataFrame, rate: float = 0.1) -> DataFrame:
    """Estimate monthly sales and their standard error from cleaned `sample_purchases` output (Horvitz-Thompson)."""
    purchases = (
        filter_dated_totals(sample)
        .groupBy(
            month_start("sale_day").alias("month_start"),
            "invoice_id",
            _uninvoiced_line_id(),
        )
        .agg(total("sales").alias("value"))
    )
    weight = 1 / rate
    return purchases.groupBy("month_start").agg(
        F.count("*").alias("sampled_purchases"),
        (weight * F.sum("value")).alias("sales_estimate"),
        F.sqrt(weight * (weight - 1) * F.sum(F.col("value") ** 2)).alias(
            "standard_error"
        ),
    )


def _uninvoiced_line_id() -> Column:
    return F.when(F.col("invoice_id").isNull(), F.col("line_id"))
