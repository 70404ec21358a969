"""Data quality queries for the raw ledger and its invoices."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators import audit, invoices
from tillbook.plans import sql_fragments as sql
from tillbook.sources.tables import read_ledger, read_table


def ledger_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per shop, the data quality issues in the raw ledger that cleaning would change or hide."""
    return audit.ledger_quality_profile(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "shops")
    )


LEDGER_QUALITY_PROFILE_SQL = f"""
WITH {sql.LINES_CTE}
SELECT shop_id, shop_name, count(*) AS line_count,
       count(*) - count(invoice_id) AS null_invoice, count(*) - count(product) AS null_product,
       count(*) - count(raw_date) AS null_date, count(*) - count(unit_price) AS null_price,
       count(*) - count(unit_cost) AS null_cost, count(*) - count(units) AS null_units,
       count(*) FILTER (product = '') AS empty_product, count(raw_date) - count(sale_day) AS unreadable_date,
       count(*) FILTER (raw_price < 0) AS negative_price, count(*) FILTER (unit_cost < 0) AS negative_cost,
       count(*) FILTER (raw_units < 0) AS negative_units,
       count(*) FILTER (received_at::DATE - sale_day > 7) AS late_lines,
       count(*) FILTER (received_at::DATE < sale_day) AS future_lines
FROM lines LEFT JOIN shops USING (shop_id) GROUP BY shop_id, shop_name"""


def negative_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's sales with negative lines made positive, dropped, or subtracted as refunds."""
    return cast_decimals_to_double(
        audit.negative_policy_comparison(read_ledger(spark, data_dir))
    )


NEGATIVE_POLICY_COMPARISON_SQL = f"""
WITH {sql.LINES_CTE}
SELECT product, count(*) FILTER (negative) AS negative_lines, {sql.SALES}::DOUBLE AS sales_abs,
       coalesce(sum(line_total) FILTER (NOT negative), 0)::DOUBLE AS sales_drop,
       coalesce(sum(if(negative, -line_total, line_total)), 0)::DOUBLE AS sales_net
FROM lines GROUP BY product"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines and the amount by which they inflate reported sales."""
    return cast_decimals_to_double(audit.repeated_lines(read_ledger(spark, data_dir)))


REPEATED_LINES_SQL = f"""
WITH {sql.LINES_CTE}
SELECT min(line_id) AS first_line_id, invoice_id, product, count(*) AS copies,
       coalesce(sum(line_total) - min(line_total), 0)::DOUBLE AS excess_sales
FROM lines WHERE invoice_id IS NOT NULL
GROUP BY invoice_id, product, invoice_date, raw_price, unit_cost, raw_units HAVING count(*) > 1"""


def below_cost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products sold below cost, with the frequency and total loss."""
    return cast_decimals_to_double(audit.below_cost_sales(read_ledger(spark, data_dir)))


BELOW_COST_SALES_SQL = f"""
WITH {sql.LINES_CTE}, {sql.PRODUCTS_CTE}
SELECT lines.product, count(*) AS loss_lines, count(*) / line_count AS loss_share, (-sum(line_profit))::DOUBLE AS loss,
       first(line_id ORDER BY line_profit, line_id) AS worst_line_id
FROM lines JOIN products ON lines.product IS NOT DISTINCT FROM products.product
WHERE line_profit < 0 GROUP BY lines.product, line_count"""


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose cost is more than three times, or less than a third of, the product's median."""
    return cast_decimals_to_double(audit.cost_outliers(read_ledger(spark, data_dir)))


COST_OUTLIERS_SQL = f"""
WITH {sql.LINES_CTE},
costed AS (SELECT *, (unit_cost * 100)::BIGINT AS cents FROM lines WHERE unit_cost > 0),
usual AS (SELECT product, median(cents) AS median_cents FROM costed GROUP BY product HAVING count(*) >= 10)
SELECT line_id, product, unit_cost::DOUBLE AS unit_cost,
       median_cents / 100 AS median_cost, cents / median_cents AS cost_ratio
FROM costed JOIN usual USING (product) WHERE cents > 3 * median_cents OR 3 * cents < median_cents"""


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines into per-invoice counts, sales and profit."""
    return cast_decimals_to_double(
        invoices.invoice_totals(read_ledger(spark, data_dir))
    )


INVOICE_TOTALS_SQL = f"""
WITH {sql.LINES_CTE}
SELECT invoice_id, min(sale_day) AS invoice_day, count(*) AS line_count, count(DISTINCT product) AS product_count,
       count(*) FILTER (negative) AS negative_lines,
       {sql.UNITS} AS units, {sql.SALES}::DOUBLE AS sales, {sql.PROFIT}::DOUBLE AS profit
FROM lines WHERE invoice_id IS NOT NULL GROUP BY invoice_id"""


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each till's invoice number sequence."""
    return invoices.invoice_number_gaps(read_ledger(spark, data_dir))


INVOICE_NUMBER_GAPS_SQL = r"""
WITH numbers AS (
    SELECT DISTINCT regexp_replace(invoice_id, '-\d+$', '') AS series,
                    regexp_extract(invoice_id, '\d+$')::BIGINT AS number
    FROM invoice_lines WHERE regexp_matches(invoice_id, '-\d{1,18}$'))
SELECT series, previous + 1 AS first_missing, number - 1 AS last_missing, number - previous - 1 AS missing_count
FROM (SELECT *, lag(number) OVER (PARTITION BY series ORDER BY number) AS previous FROM numbers)
WHERE number - previous > 1"""


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original sale and check whether the units sold cover it."""
    return invoices.match_refunds(read_ledger(spark, data_dir))


MATCH_REFUNDS_SQL = f"""
WITH {sql.LINES_CTE},
sold AS (
    SELECT invoice_id, product, unit_price, min(line_id) AS sale_line_id, sum(units) AS sold
    FROM lines WHERE raw_price > 0 AND raw_units > 0 GROUP BY ALL),
refunds AS (
    SELECT *, if(invoice_id IS NULL OR product IS NULL, units, sum(units) OVER same_sale)::BIGINT AS refunded_units
    FROM lines WHERE raw_price < 0 AND raw_units < 0
    WINDOW same_sale AS (PARTITION BY invoice_id, product, unit_price ORDER BY received_at, line_id))
SELECT line_id, sale_line_id, coalesce(sold, 0)::BIGINT AS sold_units, refunded_units,
       CASE WHEN sold IS NULL THEN 'orphan' WHEN refunded_units > sold THEN 'excess' ELSE 'covered' END AS status
FROM refunds LEFT JOIN sold USING (invoice_id, product, unit_price)"""
