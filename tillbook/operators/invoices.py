"""Invoice-level analysis of a raw ledger: totals, numbering gaps and refund matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import total
from tillbook.operators.cleaning import (
    clean_sales,
    add_pushdown_barrier,
    is_negative,
    normalize_product,
    filter_not_null,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_preceding_aggregate
from tillbook.storage.scratch import materialize

# Join key between a refund and the sales it reverses. Null keys never match.
REFUND_KEY = ("invoice_id", "product", "price")

_INVOICE_NUMBER_PATTERN = r"-(\d{1,18})\z"
_NUMBERS_PER_BUCKET = 4096


def invoice_totals(ledger: DataFrame) -> DataFrame:
    """Compute each invoice's date, counts, sales and profit. Refunds are counted as additional sales."""
    lines = clean_sales(
        ledger.filter(F.col("invoice_id").isNotNull()).withColumn(
            "negative", is_negative()
        )
    )
    return lines.groupBy("invoice_id").agg(
        F.min("invoice_date").cast("date").alias("invoice_day"),
        F.count("*").alias("line_count"),
        F.count_distinct("product").alias("product_count"),
        F.count_if("negative").alias("negative_lines"),
        total("units").alias("units"),
        total("line_total").alias("sales"),
        total("line_profit").alias("profit"),
    )


def invoice_number_gaps(ledger: DataFrame) -> DataFrame:
    """Find ranges of missing invoice numbers between the existing numbers of each series.

    Only IDs ending in a hyphen and up to 18 digits are considered; the prefix is the series. Numbers
    are grouped into bounded buckets, each annotated with the previous bucket's last number,
    so even a single very large series is distributed across the cluster.
    """
    invoice_id = F.col("invoice_id")
    digits = F.col("digits")
    parsed = add_pushdown_barrier(
        ledger.withColumn(
            "digits", F.regexp_extract(invoice_id, _INVOICE_NUMBER_PATTERN, 1)
        ),
        "digits",
    )
    buckets = (
        parsed.filter(digits != "")
        .select(
            F.left(invoice_id, F.length(invoice_id) - F.length(digits) - 1).alias(
                "series"
            ),
            digits.cast("long").alias("number"),
        )
        .groupBy("series", F.expr(f"number div {_NUMBERS_PER_BUCKET}").alias("page"))
        .agg(F.sort_array(F.collect_set("number")).alias("numbers"))
    )
    invoice_numbers = with_preceding_aggregate(
        buckets, ["series"], ["page"], F.max, F.array_max("numbers"), "last_before"
    ).select(
        "series",
        "numbers",
        "last_before",
        F.posexplode("numbers").alias("place", "number"),
    )
    previous_number = F.coalesce(F.get("numbers", F.col("place") - 1), "last_before")
    return invoice_numbers.select(
        "series",
        (previous_number + 1).alias("first_missing"),
        (F.col("number") - 1).alias("last_missing"),
        (F.col("number") - previous_number - 1).alias("missing_count"),
    ).filter(F.col("missing_count") > 0)


def is_sale() -> Column:
    """Return whether a raw line's price and quantity are both positive."""
    return (F.col("unit_price") > 0) & (F.col("units") > 0)


def is_refund() -> Column:
    """Return whether a raw line's price and quantity are both negative."""
    return (F.col("unit_price") < 0) & (F.col("units") < 0)


def with_refund_key(lines: DataFrame) -> DataFrame:
    """Derive the `REFUND_KEY` join columns for raw lines."""
    return normalize_product(lines).withColumn("price", F.abs("unit_price"))


def find_refund_candidate_sales(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return the raw ``sales`` that share an invoice with the materialized ``refunds``, with the refund key added.

    Few invoices have a refund, so filtering first avoids normalizing and grouping most sales.
    """
    refunded_invoices = materialize(refunds.select("invoice_id").distinct())
    return filter_not_null(
        with_refund_key(lookup_join(sales, refunded_invoices, ["invoice_id"])),
        "product",
    )


def match_refunds(ledger: DataFrame) -> DataFrame:
    """Match each refund to the sales it reverses.

    ``refunded_units`` is a running total per refund key in order of receipt. The status is ``orphan``
    if no sale matches, ``excess`` once refunded units exceed sold units, and ``covered`` otherwise.
    """
    lines = ledger.select(
        "line_id", "invoice_id", "product", "unit_price", "units", "received_at"
    )
    refunds = materialize(with_refund_key(lines.filter(is_refund())))
    sale_totals = (
        find_refund_candidate_sales(
            lines.filter(is_sale()).drop("received_at"), refunds
        )
        .groupBy(*REFUND_KEY)
        .agg(F.min("line_id").alias("sale_line_id"), F.sum("units").alias("sold_units"))
    )

    returned_units = -F.col("units")
    has_join_key = F.col("invoice_id").isNotNull() & F.col("product").isNotNull()
    running_totals = with_preceding_aggregate(
        refunds,
        REFUND_KEY,
        ["received_at", "line_id"],
        F.sum,
        F.when(has_join_key, returned_units),
        name="earlier",
    )
    refunded_units = F.coalesce("earlier", F.lit(0)) + returned_units
    status = (
        F.when(F.col("sale_line_id").isNull(), "orphan")
        .when(refunded_units > F.col("sold_units"), "excess")
        .otherwise("covered")
    )
    return lookup_join(
        running_totals, materialize(sale_totals), REFUND_KEY, "left"
    ).select(
        "line_id",
        "sale_line_id",
        F.coalesce("sold_units", F.lit(0)).alias("sold_units"),
        refunded_units.alias("refunded_units"),
        status.alias("status"),
    )
