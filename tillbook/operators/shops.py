"""Reports by shop. Null and unknown shop IDs form their own groups, so no lines are dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import WEEKDAYS, month_start, weekday_name
from tillbook.functions.numbers import safe_divide, total
from tillbook.operators.segments import CLOTHING, Segment, tag_segments
from tillbook.operators.totals import filter_dated_totals, aggregate_totals


def shop_period_rollup(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Roll up line count, units, sales and profit by month, shop and district, always with one grand total row.

    ``grain`` distinguishes subtotal nulls from nulls in the data. Shops are joined only after the
    lines are aggregated by shop and month.
    """
    measures = [
        total(name).alias(name) for name in ("line_count", "units", "sales", "profit")
    ]
    levels = ["district", "shop_id", "month_start"]
    monthly_totals = aggregate_totals(
        sales, "shop_id", month_start=month_start("sale_day")
    )

    grain = (
        F.when(F.grouping("month_start") == 0, "month")
        .when(F.grouping("shop_id") == 0, "shop")
        .otherwise("district")
    )
    subtotals = (
        monthly_totals.join(shops.select("shop_id", "district"), "shop_id", "left")
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(grain.alias("grain"), *measures)
    )
    grand_total = monthly_totals.agg(F.lit("total").alias("grain"), *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *levels, "line_count", "units", "sales", "profit"
    )


def segment_weekday_mix(
    sales: DataFrame, segments: Sequence[Segment] = CLOTHING
) -> DataFrame:
    """Pivot line counts by weekday for each shop and segment, and add the busiest weekday and its share."""
    weekday_cols = [name.lower() for name in WEEKDAYS]
    tagged = tag_segments(
        filter_dated_totals(sales).withColumn("weekday", F.weekday("sale_day")),
        segments,
    )
    pivot_exprs = {
        name: F.when(F.col("weekday") == day, F.col("line_count"))
        for day, name in enumerate(weekday_cols)
    }
    counts = tagged.groupBy("shop_id", "segment").agg(
        *(total(expr).alias(name) for name, expr in pivot_exprs.items())
    )
    max_count = F.greatest(*weekday_cols)
    return counts.withColumns(
        {
            "best_weekday": weekday_name(
                F.array_position(F.array(*weekday_cols), max_count).cast("int") - 1
            ),
            "best_share": safe_divide(max_count, sum(map(F.col, weekday_cols))),
        }
    )
