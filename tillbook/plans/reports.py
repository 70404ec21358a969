"""Standard sales reports built from the main ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators import reports, segments
from tillbook.operators.cleaning import clean_sales
from tillbook.operators.totals import spelling_totals
from tillbook.plans import sql_fragments as sql
from tillbook.sources.tables import read_ledger

# SQL for the nine dashboard reports. The enclosing statement must define the ``lines`` and ``products`` relations.
REPORT_SELECTS = {
    "product_catalog": "SELECT product, first_line_id FROM products",
    "units_ranking": """
        SELECT product, units, row_number() OVER (ORDER BY units DESC, product NULLS LAST) AS rank FROM products""",
    "margin_by_product": "SELECT product, margin_pct FROM products",
    "weekly_growth": f"""
        SELECT week, sales, {sql.rounded_growth("sales", "lag(sales) OVER (ORDER BY week)")} AS growth_pct
        FROM (SELECT week(sale_day) AS week, {sql.SALES}::DOUBLE AS sales
              FROM lines WHERE sale_day IS NOT NULL GROUP BY ALL)""",
    "average_sale": f"""
        SELECT count(*) AS line_count, {sql.SALES}::DOUBLE / nullif(count(*), 0) AS avg_sale,
               round_even(avg_sale * 100, 0) / 100 AS avg_sale_rounded
        FROM lines""",
    "sales_by_weekday": """
        SELECT *, row_number() OVER (ORDER BY line_count DESC, weekday) AS rank
        FROM (SELECT dayname(sale_day) AS weekday, count(*) AS line_count
              FROM lines WHERE sale_day IS NOT NULL GROUP BY ALL)""",
    "profit_by_product": """
        SELECT product, profit::DOUBLE AS profit, row_number() OVER (ORDER BY profit DESC, product NULLS LAST) AS rank
        FROM products""",
    "net_sales_by_product": "SELECT product, net_sales::DOUBLE AS net_sales FROM products",
    "segment_comparison": f"""
        WITH {sql.CLOTHING_LINES_CTE}
        SELECT segment, printf('%.2f', COLUMNS(* EXCLUDE segment)::DOUBLE)::DOUBLE
        FROM (SELECT segment, sum(unit_cost)::DOUBLE / count(unit_cost) * {sql.UNITS} AS total_cost,
                     coalesce(sum(unit_price), 0) * {sql.UNITS} AS net_sales, {sql.PROFIT} AS profit,
                     sum(unit_cost)::DOUBLE / count(unit_cost) AS avg_cost,
                     sum(unit_price)::DOUBLE / count(unit_price) AS avg_price
              FROM (VALUES ('upper'), ('lower')) AS names(segment) LEFT JOIN clothing_lines USING (segment)
              GROUP BY segment)""",
}

_MAIN_LEDGER = f"WITH {sql.LINES_CTE}, {sql.PRODUCTS_CTE}"


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct products in order of first appearance in the ledger."""
    return reports.product_catalog(spelling_totals(read_ledger(spark, data_dir)))


PRODUCT_CATALOG_SQL = f"{_MAIN_LEDGER} FROM ({REPORT_SELECTS['product_catalog']})"


def units_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by units sold, highest first."""
    return reports.units_ranking(spelling_totals(read_ledger(spark, data_dir)))


UNITS_RANKING_SQL = f"{_MAIN_LEDGER} FROM ({REPORT_SELECTS['units_ranking']})"


def product_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's unit cost, price and profit, averaged over its lines."""
    return reports.product_price_stats(spelling_totals(read_ledger(spark, data_dir)))


PRODUCT_PRICE_STATS_SQL = f"""
{_MAIN_LEDGER} SELECT product, line_count, avg_cost, avg_price, avg_price - avg_cost AS avg_profit FROM products"""


def margin_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's profit margin as an integer percentage of its average price."""
    return reports.margin_by_product(spelling_totals(read_ledger(spark, data_dir)))


MARGIN_BY_PRODUCT_SQL = f"{_MAIN_LEDGER} FROM ({REPORT_SELECTS['margin_by_product']})"


def markup_on_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's markup as an integer percentage of its average cost."""
    return reports.margin_by_product(
        spelling_totals(read_ledger(spark, data_dir)), basis="cost"
    )


MARKUP_ON_COST_SQL = f"""
{_MAIN_LEDGER}
SELECT product, trunc((avg_price - avg_cost) / nullif(avg_cost, 0) * 100)::BIGINT AS markup_pct FROM products"""


def profit_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by total profit."""
    return cast_decimals_to_double(
        reports.profit_by_product(spelling_totals(read_ledger(spark, data_dir)))
    )


PROFIT_BY_PRODUCT_SQL = f"{_MAIN_LEDGER} FROM ({REPORT_SELECTS['profit_by_product']})"


def net_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales per product."""
    return cast_decimals_to_double(
        reports.net_sales_by_product(spelling_totals(read_ledger(spark, data_dir)))
    )


NET_SALES_BY_PRODUCT_SQL = (
    f"{_MAIN_LEDGER} FROM ({REPORT_SELECTS['net_sales_by_product']})"
)


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by ISO week number, combining all years."""
    return cast_decimals_to_double(
        reports.weekly_sales(clean_sales(read_ledger(spark, data_dir)))
    )


WEEKLY_SALES_SQL = (
    f"{_MAIN_LEDGER} SELECT week, sales FROM ({REPORT_SELECTS['weekly_growth']})"
)


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week sales growth by ISO week number, combining all years."""
    return cast_decimals_to_double(
        reports.weekly_growth(clean_sales(read_ledger(spark, data_dir)))
    )


WEEKLY_GROWTH_SQL = f"{_MAIN_LEDGER} FROM ({REPORT_SELECTS['weekly_growth']})"


def weekly_growth_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week growth and cumulative sales since the first invoice, keeping years separate."""
    return cast_decimals_to_double(
        reports.weekly_growth(
            clean_sales(read_ledger(spark, data_dir)), chronological=True
        )
    )


WEEKLY_GROWTH_CHRONOLOGICAL_SQL = f"""
{_MAIN_LEDGER}
SELECT week_start, sales, {sql.rounded_growth("sales", "lag(sales) OVER weeks")} AS growth_pct,
       (sum(exact) OVER weeks)::DOUBLE AS sales_to_date
FROM (SELECT week_start, {sql.SALES} AS exact, exact::DOUBLE AS sales
      FROM lines WHERE sale_day IS NOT NULL GROUP BY week_start)
WINDOW weeks AS (ORDER BY week_start)"""


def average_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average sales amount per ledger line."""
    return reports.average_sale(clean_sales(read_ledger(spark, data_dir)))


AVERAGE_SALE_SQL = f"{_MAIN_LEDGER} FROM ({REPORT_SELECTS['average_sale']})"


def average_invoice_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average sales amount per invoice rather than per line."""
    return cast_decimals_to_double(
        reports.average_invoice_value(clean_sales(read_ledger(spark, data_dir)))
    )


AVERAGE_INVOICE_VALUE_SQL = f"""
{_MAIN_LEDGER}
SELECT count(DISTINCT invoice_id) AS invoice_count, {sql.SALES}::DOUBLE AS sales,
       sales / nullif(invoice_count, 0) AS avg_invoice
FROM lines WHERE invoice_id IS NOT NULL"""


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the week by number of sales lines."""
    return reports.sales_by_weekday(clean_sales(read_ledger(spark, data_dir)))


SALES_BY_WEEKDAY_SQL = f"{_MAIN_LEDGER} FROM ({REPORT_SELECTS['sales_by_weekday']})"


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the upper-body and lower-body clothing segments using the dashboard's pooled formulas."""
    return segments.segment_comparison(spelling_totals(read_ledger(spark, data_dir)))


SEGMENT_COMPARISON_SQL = f"{_MAIN_LEDGER} FROM ({REPORT_SELECTS['segment_comparison']})"


def segment_comparison_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the upper-body and lower-body clothing segments, summing line-level cost and sales."""
    return segments.segment_comparison(
        spelling_totals(read_ledger(spark, data_dir)), totals="line"
    )


SEGMENT_COMPARISON_BY_LINE_SQL = f"""
{_MAIN_LEDGER}, {sql.CLOTHING_LINES_CTE}, by_line AS (
    SELECT segment, sum(unit_cost * units) AS cost, sum(line_total) AS sales FROM clothing_lines GROUP BY segment)
SELECT pooled.* REPLACE (coalesce(cost, 0)::DOUBLE AS total_cost, coalesce(sales, 0)::DOUBLE AS net_sales)
FROM ({REPORT_SELECTS["segment_comparison"]}) AS pooled LEFT JOIN by_line USING (segment)"""
