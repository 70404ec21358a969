"""Regular prices inferred from a raw ledger, and the discounts relative to them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.numbers import total
from tillbook.operators.cleaning import parse_invoice_date, filter_not_null
from tillbook.operators.invoices import is_sale
from tillbook.operators.joins import lookup_join
from tillbook.operators.totals import aggregate_by_product
from tillbook.storage.scratch import materialize


def regular_price_history(ledger: DataFrame) -> DataFrame:
    """Build each product's regular price history (SCD Type 2), with units sold and discounts per period.

    A month's regular price is the most frequent price on its sale lines; ties go to the highest. Months without
    sales do not end a period, and the last period has a null ``valid_to``. The ledger is scanned once into a
    price histogram, so each window partition holds at most one row per month.
    """
    sales = parse_invoice_date(ledger.filter(is_sale() & F.col("product").isNotNull()))
    dated_sales = filter_not_null(
        sales.withColumn("month", month_start(F.col("invoice_date").cast("date"))),
        "month",
    )
    price_histogram = materialize(
        aggregate_by_product(
            dated_sales,
            "month",
            "unit_price",
            lines=(F.sum, F.lit(1)),
            units=(F.sum, F.col("units")),
        )
    )
    modal_price = F.max(F.struct("lines", "unit_price"))["unit_price"].alias(
        "regular_price"
    )
    regular_prices = materialize(
        price_histogram.groupBy("product", "month").agg(modal_price)
    )

    unit_discount = F.col("regular_price") - F.col("unit_price")
    units = F.col("units")
    measures = {
        "units": units,
        "discounted_units": F.when(unit_discount > 0, units),
        "discount": F.when(unit_discount > 0, unit_discount * units),
    }
    month_window = Window.partitionBy("product").orderBy("month")
    is_unchanged = F.col("regular_price").eqNullSafe(
        F.lag("regular_price").over(month_window)
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("product").orderBy("valid_from")
    )
    return (
        lookup_join(price_histogram, regular_prices, ["product", "month"])
        .groupBy("product", "month", "regular_price")
        .agg(*(total(measure).alias(name) for name, measure in measures.items()))
        .withColumn("changed_in", F.when(~is_unchanged, F.col("month")))
        .withColumn("valid_from", F.max("changed_in").over(month_window))
        .groupBy("product", "valid_from", "regular_price")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "product",
            "valid_from",
            valid_to.alias("valid_to"),
            "regular_price",
            *measures
        )
    )
