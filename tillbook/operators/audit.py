"""Data quality checks on a raw ledger: issues that cleaning would alter or hide, and their financial impact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_iso
from tillbook.functions.numbers import safe_divide, total
from tillbook.functions.text import folds_to_empty
from tillbook.operators.cleaning import (
    clean_numbers_and_dates,
    is_negative,
    normalize_product,
    parse_invoice_date,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import weighted_median
from tillbook.operators.totals import aggregate_by_product, normalize_product_names
from tillbook.schema import LEDGER_COLUMNS
from tillbook.storage.scratch import materialize


def ledger_quality_profile(
    ledger: DataFrame, shops: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Count the lines with each data quality issue per shop. A line may have several issues."""
    delay_days = F.datediff(F.col("received_at").cast("date"), "sale_day")
    checks = {
        "null_invoice": F.col("invoice_id").isNull(),
        "null_product": F.col("product").isNull(),
        "null_date": F.col("invoice_date").isNull(),
        "null_price": F.col("unit_price").isNull(),
        "null_cost": F.col("unit_cost").isNull(),
        "null_units": F.col("units").isNull(),
        "empty_product": folds_to_empty(F.col("product")),
        "unreadable_date": F.col("invoice_date").isNotNull()
        & F.col("sale_day").isNull(),
        "negative_price": F.col("unit_price") < 0,
        "negative_cost": F.col("unit_cost") < 0,
        "negative_units": F.col("units") < 0,
        "late_lines": delay_days > late_after_days,
        "future_lines": delay_days < 0,
    }
    counts = (
        ledger.withColumn("sale_day", parse_iso(F.col("invoice_date")).cast("date"))
        .groupBy("shop_id")
        .agg(
            F.count("*").alias("line_count"),
            *(F.count_if(check).alias(name) for name, check in checks.items())
        )
    )
    return counts.join(shops, "shop_id", "left").select(
        "shop_id", "shop_name", "line_count", *checks
    )


def negative_policy_comparison(ledger: DataFrame) -> DataFrame:
    """Compute each product's sales with negative lines made positive, dropped, or subtracted as refunds."""
    is_negative_line = is_negative()
    line_value = _line_value()
    product_totals = aggregate_by_product(
        ledger,
        negative_lines=(total, is_negative_line.cast("long")),
        sold=(total, F.when(~is_negative_line, line_value)),
        refunded=(total, F.when(is_negative_line, line_value)),
    )
    sold, refunded = F.col("sold"), F.col("refunded")
    return product_totals.select(
        "product",
        "negative_lines",
        (sold + refunded).alias("sales_abs"),
        sold.alias("sales_drop"),
        (sold - refunded).alias("sales_net"),
    )


def repeated_lines(ledger: DataFrame) -> DataFrame:
    """Find groups of duplicate lines and the amount by which they overstate sales.

    Product names and dates are normalized before comparison. Signs are kept, so a refund never duplicates its sale.
    """
    lines = (
        ledger.filter(F.col("invoice_id").isNotNull())
        .transform(normalize_product)
        .transform(parse_invoice_date)
    )
    groups = lines.groupBy(*LEDGER_COLUMNS).agg(
        F.min("line_id").alias("first_line_id"), F.count("*").alias("copies")
    )
    excess_sales = F.coalesce((F.col("copies") - 1) * _line_value(), F.lit(0))
    return groups.filter(F.col("copies") > 1).select(
        "first_line_id",
        "invoice_id",
        "product",
        "copies",
        excess_sales.alias("excess_sales"),
    )


def with_original_id(lines: DataFrame) -> DataFrame:
    """Add ``original_id``, the smallest ``line_id`` in a line's duplicate group as defined by `repeated_lines`.

    ``lines`` must already be materialized, with product names normalized, dates parsed and signs unchanged.
    """
    keyed = lines.withColumn("content", F.struct(*LEDGER_COLUMNS))
    groups = keyed.dropna(subset="invoice_id").groupBy("content")
    duplicates = groups.agg(
        F.min("line_id").alias("original_id"), F.count("*").alias("copies")
    ).filter("copies > 1")
    joined = lookup_join(
        keyed, materialize(duplicates.drop("copies")), ["content"], "left"
    )
    return joined.select(
        *lines.columns, F.coalesce("original_id", "line_id").alias("original_id")
    )


def below_cost_sales(ledger: DataFrame) -> DataFrame:
    """Find products sold below cost, with the frequency, the total loss and the line with the largest loss."""
    lines = clean_numbers_and_dates(ledger).withColumn(
        "line_loss", F.when(F.col("line_profit") < 0, -F.col("line_profit"))
    )
    loss_counts = lines.groupBy("product", "line_loss").agg(
        F.count("*").alias("lines"), F.min("line_id").alias("line_id")
    )

    loss_lines = F.sum(F.when(F.col("line_loss").isNotNull(), F.col("lines")))
    worst_line = F.min(
        F.when(F.col("line_loss").isNotNull(), F.struct(-F.col("line_loss"), "line_id"))
    )
    return (
        normalize_product_names(loss_counts)
        .groupBy("product")
        .agg(
            loss_lines.alias("loss_lines"),
            safe_divide(loss_lines, F.sum("lines")).alias("loss_share"),
            F.sum(F.col("line_loss") * F.col("lines")).alias("loss"),
            worst_line["line_id"].alias("worst_line_id"),
        )
        .filter(F.col("loss_lines") > 0)
    )


def cost_outliers(ledger: DataFrame, factor: int = 3, min_lines: int = 10) -> DataFrame:
    """Find lines whose cost is more than ``factor`` times above or below their product's exact median.

    Only positive costs are considered, and only for products with at least ``min_lines`` of them. Outliers
    are detected on a histogram of raw product names and costs, then joined back to the lines.
    """
    valid_lines = ledger.filter((F.col("unit_cost") > 0) & F.col("product").isNotNull())
    lines = valid_lines.select(
        "line_id", F.col("product").alias("spelling"), "unit_cost"
    )
    raw_counts = lines.groupBy("spelling", "unit_cost").agg(F.count("*").alias("lines"))
    spelling_counts = materialize(
        normalize_product_names(raw_counts.withColumn("product", F.col("spelling")))
    )

    histogram = spelling_counts.groupBy("product", "unit_cost").agg(
        F.sum("lines").alias("lines")
    )
    medians = weighted_median(histogram, ["product"], "unit_cost", "lines").filter(
        F.col("lines") >= min_lines
    )
    with_medians = lookup_join(
        spelling_counts, materialize(medians.select("product", "median")), ["product"]
    )

    cost, median = F.col("unit_cost"), F.col("median")
    outliers = materialize(
        with_medians.filter((cost > median * factor) | (cost * factor < median))
    )
    return lookup_join(lines, outliers, ["spelling", "unit_cost"]).select(
        "line_id",
        "product",
        "unit_cost",
        median.alias("median_cost"),
        safe_divide(cost, median).alias("cost_ratio"),
    )


def _line_value() -> Column:
    return F.abs(F.col("unit_price") * F.col("units"))
