"""Product queries: scorecards, ABC classification, segments and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators import baskets, prices, products, segment_tree
from tillbook.operators.totals import spelling_totals
from tillbook.plans import sql_fragments as sql
from tillbook.sources.binding import compute_warehouse_totals
from tillbook.sources.tables import read_ledger, read_table

_MEMBERS = f"""
listed AS (
    SELECT segment_id, list({sql.normalize_name("typed")}) AS names
    FROM (SELECT segment_id, unnest(products) AS typed FROM product_segments) GROUP BY segment_id),
members AS (
    SELECT segment_id, product
    FROM product_segments LEFT JOIN listed USING (segment_id)
    JOIN (SELECT DISTINCT product FROM lines WHERE product IS NOT NULL)
      ON coalesce(list_contains(names, product), false) <> inverted)"""

_CONTENTS = """
contents AS (SELECT DISTINCT invoice_id, product FROM lines WHERE invoice_id IS NOT NULL AND product <> ''),
overall AS (SELECT count(DISTINCT invoice_id) FROM contents)"""


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all product reports into a scorecard with invoice counts, shop counts and share of sales."""
    return cast_decimals_to_double(
        products.product_scorecard(read_ledger(spark, data_dir))
    )


PRODUCT_SCORECARD_SQL = f"""
WITH {sql.LINES_CTE}, {sql.PRODUCTS_CTE}, reach AS (
    SELECT product AS name, count(DISTINCT invoice_id) AS invoice_count, count(DISTINCT shop_id) AS shop_count,
           min(sale_day) AS first_day, max(sale_day) AS last_day
    FROM lines GROUP BY product)
SELECT product, line_count, invoice_count, shop_count, units, net_sales::DOUBLE AS net_sales, profit::DOUBLE AS profit,
       margin_pct, net_sales::DOUBLE / nullif(sum(net_sales) OVER (), 0)::DOUBLE AS sales_share, first_day, last_day
FROM products JOIN reach ON product IS NOT DISTINCT FROM name"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of sales."""
    return cast_decimals_to_double(
        products.classify_products_abc(spelling_totals(read_ledger(spark, data_dir)))
    )


PRODUCT_ABC_CLASSES_SQL = f"""
WITH {sql.LINES_CTE}, {sql.PRODUCTS_CTE}, running AS (
    SELECT *, row_number() OVER best_first AS rank,
           sum(net_sales) OVER best_first AS so_far, sum(net_sales) OVER () AS overall
    FROM products WINDOW best_first AS (ORDER BY net_sales DESC, product NULLS LAST))
SELECT product, net_sales::DOUBLE AS net_sales, rank, so_far::DOUBLE / nullif(overall, 0)::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - net_sales) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - net_sales) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM running"""


def profit_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's year-over-year profit change into volume, price and cost effects."""
    return cast_decimals_to_double(
        products.decompose_profit_change(read_ledger(spark, data_dir))
    )


PROFIT_CHANGE_BREAKDOWN_SQL = f"""
WITH {sql.LINES_CTE}, years AS (
    SELECT product, year(sale_day) AS sale_year, sum(units) AS u, sum(line_profit) AS profit,
           (sum(line_total) * 100)::DOUBLE / u / 100 AS p, (sum(unit_cost * units) * 100)::DOUBLE / u / 100 AS c
    FROM lines WHERE line_profit IS NOT NULL AND units > 0 GROUP BY product, year(sale_day))
SELECT now.product, now.sale_year, (now.profit - was.profit)::DOUBLE AS profit_change,
       (now.u - was.u) * (was.p - was.c) AS volume_effect,
       now.u * (now.p - was.p) AS price_effect, now.u * (was.c - now.c) AS cost_effect
FROM years AS now JOIN years AS was ON was.product = now.product AND was.sale_year = now.sale_year - 1"""


def warehouse_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product report from the warehouse ``lineitem`` and ``part`` tables, which have no cost data."""
    totals = compute_warehouse_totals(
        read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "part")
    )
    return cast_decimals_to_double(products.build_product_report(totals))


WAREHOUSE_PRODUCT_REPORT_SQL = f"""
WITH ledger AS (
    SELECT l_orderkey AS line_id, p_name AS product, NULL::VARCHAR AS invoice_date,
           {sql.round_to_cents("p_retailprice")} AS unit_price,
           NULL::DECIMAL(18, 2) AS unit_cost, try_cast(trunc(l_quantity) AS BIGINT) AS units
    FROM lineitem LEFT JOIN part ON p_partkey = l_partkey),
lines AS {sql.cleaned_lines_subquery("ledger")}, {sql.PRODUCTS_CTE}
SELECT product, line_count, units, net_sales::DOUBLE AS net_sales, avg_price,
       row_number() OVER (ORDER BY units DESC, product NULLS LAST) AS rank
FROM products"""


def custom_segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user-defined segments, which may overlap, summing cost and sales at line level."""
    segments = read_table(spark, data_dir, "product_segments")
    return cast_decimals_to_double(
        segment_tree.custom_segment_comparison(
            spelling_totals(read_ledger(spark, data_dir)), segments
        )
    )


CUSTOM_SEGMENT_COMPARISON_SQL = f"""
WITH {sql.LINES_CTE}, {_MEMBERS}
SELECT segment_id, segment_name, count(line_id) AS line_count,
       coalesce(sum(unit_cost * units), 0)::DOUBLE AS total_cost,
       {sql.SALES}::DOUBLE AS net_sales, {sql.PROFIT}::DOUBLE AS profit,
       avg(unit_cost) AS avg_cost, avg(unit_price) AS avg_price
FROM product_segments LEFT JOIN members USING (segment_id) LEFT JOIN lines USING (product)
GROUP BY segment_id, segment_name"""


def segment_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales through the segment hierarchy without double-counting lines."""
    segments = read_table(spark, data_dir, "product_segments")
    return cast_decimals_to_double(
        segment_tree.segment_tree_rollup(
            spelling_totals(read_ledger(spark, data_dir)), segments
        )
    )


SEGMENT_TREE_ROLLUP_SQL = f"""
WITH RECURSIVE {sql.LINES_CTE}, {_MEMBERS},
families(head, segment_id) AS (
    SELECT segment_id, segment_id FROM product_segments
    UNION
    SELECT head, child.segment_id
    FROM families JOIN product_segments AS child ON child.parent_id = families.segment_id),
sizes AS (SELECT head, count(*) AS family_size FROM families GROUP BY head),
reached AS (SELECT DISTINCT head, product FROM families JOIN members USING (segment_id))
SELECT head AS segment_id, family_size, count(line_id) AS line_count,
       {sql.UNITS} AS units, {sql.SALES}::DOUBLE AS net_sales
FROM sizes LEFT JOIN reached USING (head) LEFT JOIN lines USING (product) GROUP BY head, family_size"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur on at least five invoices, with their lift."""
    return baskets.find_frequent_pairs(read_ledger(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {sql.LINES_CTE}, {_CONTENTS}, counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS n FROM contents)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets, a.n AS baskets_a, b.n AS baskets_b,
       count(*) * (FROM overall) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.invoice_id = b.invoice_id AND a.product < b.product
GROUP BY a.product, b.product, a.n, b.n HAVING count(*) >= 5"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products bought on the same invoice."""
    return baskets.find_frequent_itemsets(read_ledger(spark, data_dir))


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {sql.LINES_CTE}, {_CONTENTS},
occurrences(products, invoice_id) AS (
    SELECT [product], invoice_id FROM contents
    UNION ALL
    SELECT list_append(products, product), invoice_id
    FROM occurrences JOIN contents USING (invoice_id) WHERE product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product) >= greatest(10, (FROM overall) / 2000))
SELECT products, len(products) AS set_size, count(*) AS baskets, count(*) / (FROM overall) AS support
FROM occurrences WHERE len(products) > 1 GROUP BY products"""


def regular_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's regular price history, with the discounts given in each validity period."""
    return cast_decimals_to_double(
        prices.regular_price_history(read_ledger(spark, data_dir))
    )


REGULAR_PRICE_HISTORY_SQL = f"""
WITH {sql.LINES_CTE}, sales AS (
    FROM lines WHERE raw_price > 0 AND raw_units > 0 AND month_start IS NOT NULL AND product IS NOT NULL),
months AS (
    SELECT product, month_start, unit_price AS regular FROM sales GROUP BY product, month_start, unit_price
    QUALIFY row_number() OVER (PARTITION BY product, month_start ORDER BY count(*) DESC, unit_price DESC) = 1),
periods AS (
    SELECT product, month_start AS valid_from, regular,
           lead(month_start) OVER (PARTITION BY product ORDER BY month_start) AS valid_to
    FROM (FROM months QUALIFY regular IS DISTINCT FROM lag(regular) OVER (PARTITION BY product ORDER BY month_start)))
SELECT product, valid_from, valid_to, regular::DOUBLE AS regular_price, {sql.UNITS} AS units,
       coalesce(sum(units) FILTER (unit_price < regular), 0)::BIGINT AS discounted_units,
       coalesce(sum((regular - unit_price) * units) FILTER (unit_price < regular), 0)::DOUBLE AS discount
FROM periods JOIN sales USING (product) WHERE month_start >= valid_from AND coalesce(month_start < valid_to, true)
GROUP BY product, valid_from, valid_to, regular"""
