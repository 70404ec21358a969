"""The standard sales reports.

Each takes ``sales``: cleaned lines, or totals at a sufficiently fine grain. Monetary sums stay exact
decimals; averages and percentages are doubles. Null products form their own group. Reports that
accept ``by`` are computed separately for each value of those columns.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import iso_week, week_start, weekday_name
from tillbook.functions.numbers import growth_pct, safe_divide, round_scaled, total
from tillbook.operators.ordered import by_name, with_rank
from tillbook.operators.totals import filter_dated_totals, aggregate_totals

_MARGIN_COLUMNS = {"price": "margin_pct", "cost": "markup_pct"}


def with_product_metrics(product_totals: DataFrame) -> DataFrame:
    """Add the product report metrics to totals that already have one row per product.

    Averages are per line, not per unit, and lines with a null amount still count in the denominator.
    Percentages are computed in doubles and truncated toward zero, so price 100 and cost 71 give a
    margin of 28. They are null when the denominator is 0.
    """
    avg_cost = safe_divide("cost_sum", "line_count")
    avg_price = safe_divide("price_sum", "line_count")
    avg_profit = avg_price - avg_cost
    return product_totals.withColumns(
        {
            "net_sales": F.col("sales"),
            "avg_cost": avg_cost,
            "avg_price": avg_price,
            "avg_profit": avg_profit,
            "margin_pct": (safe_divide(avg_profit, avg_price) * 100).try_cast("long"),
            "markup_pct": (safe_divide(avg_profit, avg_cost) * 100).try_cast("long"),
        }
    )


def _order_by_first_line(figures: DataFrame) -> DataFrame:
    return figures.select("product", "first_line_id").orderBy(
        "first_line_id", by_name()
    )


def _order_by_product(figures: DataFrame, figure: str) -> DataFrame:
    return figures.select("product", figure).orderBy(by_name())


def _rank_by_metric(figures: DataFrame, figure: str) -> DataFrame:
    return with_rank(figures.select("product", figure), F.desc(figure), by_name())


# Product reports as views over `with_product_metrics` output, for totals already aggregated by product.
PRODUCT_REPORTS = {
    "product_catalog": _order_by_first_line,
    "units_ranking": partial(_rank_by_metric, figure="units"),
    "margin_by_product": partial(_order_by_product, figure="margin_pct"),
    "profit_by_product": partial(_rank_by_metric, figure="profit"),
    "net_sales_by_product": partial(_order_by_product, figure="net_sales"),
}


def product_catalog(sales: DataFrame) -> DataFrame:
    """List the products sold in order of first appearance, or by name if the ledger has no ``line_id``."""
    return _order_by_first_line(_compute_product_metrics(sales))


def units_ranking(sales: DataFrame) -> DataFrame:
    """Rank all products by units sold, highest first."""
    return _rank_by_metric(_compute_product_metrics(sales), "units")


def product_price_stats(sales: DataFrame) -> DataFrame:
    """Return each product's line count and average unit cost, price and profit."""
    return _compute_product_metrics(sales).select(
        "product", "line_count", "avg_cost", "avg_price", "avg_profit"
    )


def margin_by_product(sales: DataFrame, basis: str = "price") -> DataFrame:
    """Return each product's profit as an integer percentage of its price (``margin_pct``) or cost (``markup_pct``)."""
    if basis not in _MARGIN_COLUMNS:
        raise ValueError(
            f"Unknown basis {basis!r}: choose from {', '.join(_MARGIN_COLUMNS)}"
        )
    return _order_by_product(_compute_product_metrics(sales), _MARGIN_COLUMNS[basis])


def profit_by_product(sales: DataFrame) -> DataFrame:
    """Rank all products by total profit, highest first."""
    return _rank_by_metric(_compute_product_metrics(sales), "profit")


def net_sales_by_product(sales: DataFrame) -> DataFrame:
    """Return each product's sales value, ordered by name. No deductions are applied."""
    return _order_by_product(_compute_product_metrics(sales), "net_sales")


def weekly_sales(sales: DataFrame, chronological: bool = False) -> DataFrame:
    """Return sales per ISO ``week`` number across all years, or per ``week_start`` if ``chronological``."""
    weekly_totals, week_col = _compute_weekly_sales(sales, chronological)
    return weekly_totals.orderBy(week_col)


def weekly_growth(
    sales: DataFrame, chronological: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Return `weekly_sales` with growth over the previous non-empty week, rounded to two decimals.

    If ``chronological``, also adds ``sales_to_date``. Each window partition holds one row per week,
    so its size is bounded by the calendar rather than by the ledger.
    """
    weekly_totals, week_col = _compute_weekly_sales(sales, chronological, by)
    week_window = Window.partitionBy(*by).orderBy(week_col)
    current = F.col("sales").cast("double")
    previous = F.lag(current).over(week_window)
    new_columns = {"growth_pct": round_scaled(growth_pct(current - previous, previous))}
    if chronological:
        new_columns["sales_to_date"] = F.sum("sales").over(week_window)
    return weekly_totals.withColumns(new_columns)


def average_sale(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the average line value, both unrounded and rounded to two decimals; null for an empty ledger."""
    average = safe_divide("sales", "line_count")
    return aggregate_totals(sales, *by).select(
        *by,
        "line_count",
        average.alias("avg_sale"),
        round_scaled(average).alias("avg_sale_rounded"),
    )


def average_invoice_value(lines: DataFrame) -> DataFrame:
    """Return the average invoice value over the cleaned lines with a non-null ``invoice_id``."""
    invoices = aggregate_totals(
        lines.filter(F.col("invoice_id").isNotNull()), "invoice_id"
    )
    grand_total = invoices.agg(
        F.count("*").alias("invoice_count"), total("sales").alias("sales")
    )
    return grand_total.withColumn("avg_invoice", safe_divide("sales", "invoice_count"))


def sales_by_weekday(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank the days of the week by line count, highest first. Days without lines are omitted."""
    weekday_totals = aggregate_totals(
        filter_dated_totals(sales), *by, weekday=F.weekday("sale_day")
    )
    weekday_counts = weekday_totals.select(
        *by, weekday_name("weekday").alias("weekday"), "line_count"
    )
    rank_window = Window.partitionBy(*by).orderBy(F.desc("line_count"), "weekday")
    return weekday_counts.withColumn(
        "rank", F.row_number().over(rank_window).cast("long")
    )


def _compute_product_metrics(sales: DataFrame) -> DataFrame:
    return with_product_metrics(aggregate_totals(sales, "product"))


def _compute_weekly_sales(
    sales: DataFrame, chronological: bool, by: Sequence[str] = ()
) -> tuple[DataFrame, str]:
    week_col, week_func = (
        ("week_start", week_start) if chronological else ("week", iso_week)
    )
    return (
        aggregate_totals(
            filter_dated_totals(sales), *by, **{week_col: week_func("sale_day")}
        ).select(*by, week_col, "sales"),
        week_col,
    )
