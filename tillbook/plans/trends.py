"""Queries for sales trends over time and across shops."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import WEEKDAYS
from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators import shops, trends
from tillbook.operators.cleaning import clean_sales
from tillbook.plans import sql_fragments as sql
from tillbook.sources.tables import read_ledger, read_table

_DATED = f"WITH {sql.LINES_CTE}, {sql.CLOTHING_LINES_CTE}, dated AS (FROM lines WHERE sale_day IS NOT NULL)"


def weekly_best_and_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five products by units sold for each week."""
    return trends.weekly_best_and_worst(clean_sales(read_ledger(spark, data_dir)))


WEEKLY_BEST_AND_WORST_SQL = f"""
{_DATED}, weeks AS (SELECT week_start, product, {sql.UNITS} AS units FROM dated WHERE product IS NOT NULL GROUP BY ALL)
SELECT week_start, 'best' AS side, row_number() OVER (PARTITION BY week_start ORDER BY units DESC, product) AS rank,
       product, units
FROM weeks QUALIFY rank <= 5
UNION ALL
SELECT week_start, 'worst', row_number() OVER (PARTITION BY week_start ORDER BY units, product) AS rank, product, units
FROM weeks QUALIFY rank <= 5"""


def product_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sales and week-over-week growth per product."""
    return cast_decimals_to_double(
        trends.product_weekly_growth(clean_sales(read_ledger(spark, data_dir)))
    )


PRODUCT_WEEKLY_GROWTH_SQL = f"""
{_DATED}, weeks AS (SELECT product, week_start, {sql.SALES} AS exact FROM dated GROUP BY ALL)
SELECT product, week_start, exact::DOUBLE AS sales, previous_week,
       CASE WHEN previous IS NULL OR exact = previous THEN 0
            WHEN previous = 0 THEN 'infinity'::DOUBLE
            ELSE 100 * (exact - previous)::DOUBLE / previous::DOUBLE END AS growth_pct
FROM (SELECT *, lag(week_start) OVER history AS previous_week, lag(exact) OVER history AS previous
      FROM weeks WINDOW history AS (PARTITION BY product ORDER BY week_start))"""


def year_over_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly sales of the upper and lower clothing segments with the same week of the prior year."""
    return cast_decimals_to_double(
        trends.year_over_year_sales(clean_sales(read_ledger(spark, data_dir)))
    )


YEAR_OVER_YEAR_SALES_SQL = f"""
{_DATED}, weeks AS (
    SELECT segment, isoyear(sale_day) AS iso_year, week(sale_day) AS week, {sql.SALES} AS exact
    FROM clothing_lines WHERE sale_day IS NOT NULL GROUP BY ALL)
SELECT now.segment, now.iso_year, now.week, now.exact::DOUBLE AS sales, prior.exact::DOUBLE AS prior_sales,
       100 * (now.exact - prior.exact)::DOUBLE / nullif(prior.exact, 0)::DOUBLE AS growth_pct
FROM weeks AS now
LEFT JOIN weeks AS prior
  ON prior.segment = now.segment AND prior.week = now.week AND prior.iso_year = now.iso_year - 1"""


def daily_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per shop, with a running total and a 28-day moving average."""
    return cast_decimals_to_double(
        trends.daily_running_sales(clean_sales(read_ledger(spark, data_dir)))
    )


DAILY_RUNNING_SALES_SQL = f"""
{_DATED}
SELECT shop_id, sale_day, exact::DOUBLE AS sales, (sum(exact) OVER history)::DOUBLE AS sales_to_date,
       (sum(exact) OVER (history RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE / 28 AS avg_28_days
FROM (SELECT shop_id, sale_day, {sql.SALES} AS exact FROM dated GROUP BY ALL)
WINDOW history AS (PARTITION BY shop_id ORDER BY sale_day)"""


def catalog_changes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and lapsed products per month."""
    return trends.catalog_changes_by_month(clean_sales(read_ledger(spark, data_dir)))


CATALOG_CHANGES_BY_MONTH_SQL = f"""
{_DATED},
active AS (SELECT DISTINCT product, month_start FROM dated WHERE product IS NOT NULL),
carried AS (SELECT product, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active FROM active),
marked AS (SELECT *, month_start = min(month_start) OVER (PARTITION BY product) AS is_new FROM active)
SELECT month_start, count(is_new) AS active_products, count(*) FILTER (is_new) AS new_products,
       count(is_new) FILTER (was_active) AS continuing_products,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returning_products,
       count(*) FILTER (is_new IS NULL) AS lapsed_products
FROM marked FULL JOIN carried USING (product, month_start) GROUP BY ALL HAVING active_products > 0"""


def shop_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and profit by district, shop and month, with subtotals at every level."""
    lines_df = clean_sales(read_ledger(spark, data_dir))
    return cast_decimals_to_double(
        shops.shop_period_rollup(lines_df, read_table(spark, data_dir, "shops"))
    )


SHOP_PERIOD_ROLLUP_SQL = f"""
WITH {sql.LINES_CTE}
SELECT ['month', 'shop', 'district', 'total'][1 + bit_count(grouping(district, shop_id, month_start))] AS grain,
       district, shop_id, month_start, count(*) AS line_count,
       {sql.UNITS} AS units, {sql.SALES}::DOUBLE AS sales, {sql.PROFIT}::DOUBLE AS profit
FROM lines LEFT JOIN shops USING (shop_id) GROUP BY ROLLUP (district, shop_id, month_start)"""


def segment_weekday_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines by weekday for each shop and clothing segment."""
    return shops.segment_weekday_mix(clean_sales(read_ledger(spark, data_dir)))


SEGMENT_WEEKDAY_MIX_SQL = f"""
{_DATED}, days AS (
    SELECT shop_id, segment, isodow(sale_day) AS day_no, dayname(sale_day) AS weekday, count(*) AS n
    FROM clothing_lines WHERE sale_day IS NOT NULL GROUP BY ALL)
SELECT shop_id, segment,
       {", ".join(f"coalesce(max(n) FILTER (weekday = '{day}'), 0) AS {day.lower()}" for day in WEEKDAYS)},
       first(weekday ORDER BY n DESC, day_no) AS best_weekday, max(n) / sum(n) AS best_share
FROM days GROUP BY shop_id, segment"""
