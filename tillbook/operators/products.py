"""Product analytics: scorecards, ABC classification and profit change decomposition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_divide
from tillbook.operators.cleaning import clean_numbers_and_dates, filter_not_null
from tillbook.operators.joins import null_safe_join
from tillbook.operators.ordered import by_name, with_preceding_aggregate, with_rank
from tillbook.operators.reports import with_product_metrics
from tillbook.operators.totals import (
    as_totals,
    filter_dated_totals,
    normalize_product_names,
    merged_measures,
    aggregate_totals,
)
from tillbook.storage.scratch import materialize


def build_product_report(sales: DataFrame) -> DataFrame:
    """Return line count, units, sales and average price per product, ranked by units. Costs are not required."""
    metrics = with_product_metrics(aggregate_totals(sales, "product"))
    report = metrics.select("product", "line_count", "units", "net_sales", "avg_price")
    return with_rank(report, F.desc("units"), by_name())


def product_scorecard(ledger: DataFrame) -> DataFrame:
    """Combine a raw ledger's product metrics with each product's invoice count, shop count and share of sales.

    Distinct invoices and shops are counted in a separate aggregation over only the columns they need.
    A single aggregation would put every other measure through a shuffle of nearly as many rows as the ledger has.
    """
    lines = as_totals(clean_numbers_and_dates(ledger)).withColumns(
        dict.fromkeys(("first_day", "last_day"), F.col("sale_day"))
    )
    agg_exprs = [
        *merged_measures(),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    totals_by_spelling = normalize_product_names(
        lines.groupBy("product").agg(*agg_exprs)
    )
    metrics = with_product_metrics(
        totals_by_spelling.groupBy("product").agg(*agg_exprs)
    )
    products = materialize(
        metrics.select(
            "product",
            "line_count",
            "units",
            "net_sales",
            "profit",
            "margin_pct",
            "first_day",
            "last_day",
        )
    )
    distinct_counts = (
        normalize_product_names(ledger)
        .groupBy("product")
        .agg(
            F.count_distinct("invoice_id").alias("invoice_count"),
            F.count_distinct("shop_id").alias("shop_count"),
        )
    )
    total_sales = products.select(F.sum("net_sales")).scalar()
    return null_safe_join(distinct_counts, products, ["product"]).select(
        "product",
        "line_count",
        "invoice_count",
        "shop_count",
        "units",
        "net_sales",
        "profit",
        "margin_pct",
        safe_divide("net_sales", total_sales).alias("sales_share"),
        "first_day",
        "last_day",
    )


def classify_products_abc(
    sales: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Classify products by cumulative share of sales.

    A product is class A if higher-ranked products account for less than ``a_pct`` percent of total
    sales, B if they account for less than ``b_pct``, and C otherwise. The comparisons are exact.
    """
    products = aggregate_totals(sales, "product").select(
        "product", F.col("sales").alias("net_sales")
    )
    ranked = with_rank(products, F.desc("net_sales"), by_name())
    cumulative = with_preceding_aggregate(
        ranked, [], ["rank"], F.sum, F.col("net_sales"), "earlier", overall="overall"
    )

    preceding_sales = F.coalesce("earlier", F.lit(0))
    total_sales = F.col("overall")
    abc_class = (
        F.when(preceding_sales * 100 < total_sales * a_pct, "A")
        .when(preceding_sales * 100 < total_sales * b_pct, "B")
        .otherwise("C")
    )
    return cumulative.select(
        "product",
        "net_sales",
        "rank",
        safe_divide(preceding_sales + F.col("net_sales"), total_sales).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def decompose_profit_change(ledger: DataFrame) -> DataFrame:
    """Decompose each product's profit change between consecutive calendar years into volume, price and cost effects.

    Only raw lines with a date, product, price, cost and positive units are included. Prices and costs
    are unit-weighted averages. The three effects sum to the profit change.
    """
    lines = filter_dated_totals(
        clean_numbers_and_dates(ledger)
        .dropna(subset=["unit_price", "unit_cost"])
        .filter(F.col("units") > 0)
    )
    totals_by_spelling = normalize_product_names(
        aggregate_totals(lines, "product", sale_year=F.year("sale_day").cast("long"))
    )
    yearly_totals = aggregate_totals(
        filter_not_null(totals_by_spelling, "product"), "product", "sale_year"
    )

    previous_year = F.lag(
        F.struct("sale_year", "units", "sales", "cost_of_sales", "profit")
    )
    year_pairs = yearly_totals.withColumn(
        "before", previous_year.over(Window.partitionBy("product").orderBy("sale_year"))
    )
    units_change = F.col("units") - F.col("before.units")
    # Adding to or subtracting from 0.0 prevents a zero effect from appearing as -0.0.
    return year_pairs.filter(
        F.col("before.sale_year") == F.col("sale_year") - 1
    ).select(
        "product",
        "sale_year",
        (F.col("profit") - F.col("before.profit")).alias("profit_change"),
        (0.0 + units_change * safe_divide("before.profit", "before.units")).alias(
            "volume_effect"
        ),
        _unit_amount_effect("sales").alias("price_effect"),
        (0.0 - _unit_amount_effect("cost_of_sales")).alias("cost_effect"),
    )


def _unit_amount_effect(amount_col: str) -> Column:
    """Return the current year's units multiplied by the change in the average amount per unit.

    Cross-multiplies in decimals so that an unchanged average gives exactly 0, falling back to doubles on overflow.
    """
    units = F.col("units")
    previous_units = F.col("before.units")
    amount = F.col(amount_col)
    previous_amount = F.col(f"before.{amount_col}")
    numerator = F.try_subtract(
        F.try_multiply(amount, previous_units), F.try_multiply(previous_amount, units)
    )
    return F.coalesce(
        safe_divide(numerator, previous_units),
        units
        * (safe_divide(amount, units) - safe_divide(previous_amount, previous_units)),
    )
