"""Sales trends over time. All functions take cleaned lines or totals with a ``sale_day`` column.

Every window function runs after aggregation and over a single time series, so each partition holds
at most one row per day, week or month, regardless of the number of input lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import iso_week, iso_year, month_start, week_start
from tillbook.functions.numbers import growth_pct, safe_divide
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.segments import CLOTHING, Segment, tag_segments
from tillbook.operators.totals import filter_dated_totals, aggregate_totals


def aggregate_by_product_week(sales: DataFrame) -> DataFrame:
    """Aggregate totals by product and ``week_start``, the Monday of the sale's week."""
    return aggregate_totals(
        filter_dated_totals(sales), "product", week_start=week_start("sale_day")
    )


def weekly_best_and_worst(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each week's best- and worst-selling products by units, breaking ties by ascending name.

    Spark keeps only the first ``top_n`` rows per group in each task before the shuffle.
    """
    weekly_totals = aggregate_by_product_week(filter_not_null(sales, "product"))
    exploded = weekly_totals.select(
        "week_start",
        F.explode(F.lit(["best", "worst"])).alias("side"),
        "product",
        "units",
    )
    sort_key = F.when(F.col("side") == "best", -F.col("units")).otherwise(
        F.col("units")
    )
    rank = F.row_number().over(
        Window.partitionBy("week_start", "side").orderBy(sort_key, "product")
    )
    top_ranked = exploded.withColumn("rank", rank).filter(F.col("rank") <= top_n)
    return top_ranked.select(
        "week_start", "side", F.col("rank").cast("long"), "product", "units"
    )


def product_weekly_growth(sales: DataFrame) -> DataFrame:
    """Compute each product's weekly sales and growth relative to its previous week with data."""
    product_window = Window.partitionBy("product").orderBy("week_start")
    previous_sales = F.lag("sales").over(product_window)
    return aggregate_by_product_week(sales).select(
        "product",
        "week_start",
        "sales",
        F.lag("week_start").over(product_window).alias("previous_week"),
        growth_pct(F.col("sales") - previous_sales, previous_sales).alias("growth_pct"),
    )


def year_over_year_sales(
    sales: DataFrame, segments: Sequence[Segment] = CLOTHING
) -> DataFrame:
    """Compare each segment's sales per ISO week with the same week of the prior ISO year."""
    tagged = tag_segments(filter_dated_totals(sales), segments)
    weekly_totals = aggregate_totals(
        tagged, "segment", week_start=week_start("sale_day")
    ).select(
        "segment",
        iso_year("week_start").alias("iso_year"),
        iso_week("week_start").alias("week"),
        "sales",
    )
    prior_year_window = (
        Window.partitionBy("segment", "week").orderBy("iso_year").rangeBetween(-1, -1)
    )
    sales_change = (F.col("sales") - F.col("prior_sales")).cast("double")
    return weekly_totals.withColumn(
        "prior_sales", F.max("sales").over(prior_year_window)
    ).withColumn("growth_pct", safe_divide(100 * sales_change, "prior_sales"))


def daily_running_sales(sales: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute each shop's daily sales, running total and moving average over ``window_days`` calendar days."""
    shop_window = Window.partitionBy("shop_id").orderBy("day_no")
    rolling_sum = F.sum("sales").over(shop_window.rangeBetween(1 - window_days, 0))
    daily_totals = aggregate_totals(
        filter_dated_totals(sales), "shop_id", "sale_day"
    ).withColumn("day_no", F.unix_date("sale_day"))
    return daily_totals.select(
        "shop_id",
        "sale_day",
        "sales",
        F.sum("sales").over(shop_window).alias("sales_to_date"),
        safe_divide(rolling_sum, F.lit(window_days)).alias(f"avg_{window_days}_days"),
    )


def catalog_changes_by_month(sales: DataFrame) -> DataFrame:
    """Count the active, new, continuing, returning and lapsed products in each month."""
    product_months = filter_dated_totals(filter_not_null(sales, "product")).select(
        "product", month_start("sale_day").alias("month_start")
    )
    previous_month = F.add_months("month_start", -1)

    last_active = F.lag("month_start").over(
        Window.partitionBy("product").orderBy("month_start")
    )
    monthly_counts = (
        product_months.distinct()
        .withColumn("last_active", last_active)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("active_products"),
            F.count_if(F.col("last_active").isNull()).alias("new_products"),
            F.count_if(F.col("last_active") == previous_month).alias(
                "continuing_products"
            ),
            F.count_if(F.col("last_active") < previous_month).alias(
                "returning_products"
            ),
        )
    )

    month_window = Window.orderBy("month_start")
    previous_active_count = F.when(
        F.lag("month_start").over(month_window) == previous_month,
        F.lag("active_products").over(month_window),
    )
    return monthly_counts.withColumn(
        "lapsed_products",
        previous_active_count.otherwise(0) - F.col("continuing_products"),
    )
