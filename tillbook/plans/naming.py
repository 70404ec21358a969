"""Queries that resolve misspelled and renamed products to canonical names."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators import naming
from tillbook.operators.totals import spelling_totals
from tillbook.plans import sql_fragments as sql
from tillbook.sources.tables import read_ledger, read_table


def product_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspellings that remain after normalization, using the most frequent spelling as canonical."""
    return naming.cluster_product_spellings(
        spelling_totals(read_ledger(spark, data_dir))
    )


PRODUCT_SPELLING_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.LINES_CTE}, {sql.PRODUCTS_CTE},
links AS MATERIALIZED (
    SELECT a.product AS name, b.product AS neighbour
    FROM products AS a JOIN products AS b ON length(b.product) BETWEEN length(a.product) - 1 AND length(a.product) + 1
    WHERE length(a.product) >= 6 AND length(b.product) >= 6 AND levenshtein(a.product, b.product) = 1),
reached(origin, name) AS (
    SELECT product, product FROM products WHERE product IS NOT NULL
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (name))
SELECT origin AS product, first(name ORDER BY line_count DESC, name) AS canonical, count(*) AS cluster_size,
       max(line_count) FILTER (name = origin) AS line_count, {sql.UNITS} AS cluster_units
FROM reached JOIN products ON name = products.product GROUP BY origin"""


def resolve_product_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each product's rename chain and report its sales under the final name."""
    renames = read_table(spark, data_dir, "product_renames")
    return cast_decimals_to_double(
        naming.resolve_product_renames(
            spelling_totals(read_ledger(spark, data_dir)), renames
        )
    )


RESOLVE_PRODUCT_RENAMES_SQL = f"""
WITH RECURSIVE {sql.LINES_CTE}, {sql.PRODUCTS_CTE},
renames AS MATERIALIZED (
    SELECT name, first(next_name ORDER BY decided_on DESC, rename_id DESC) AS next_name
    FROM (SELECT *, {sql.normalize_name("old_name")} AS name, {sql.normalize_name("new_name")} AS next_name FROM product_renames)
    WHERE name <> '' AND next_name <> '' GROUP BY name),
reached(origin, name) AS (
    SELECT name, next_name FROM renames
    UNION
    SELECT origin, next_name FROM reached JOIN renames USING (name)),
ends AS (
    SELECT origin AS product, min(name) AS final_name FROM reached
    WHERE name NOT IN (SELECT name FROM renames) OR name IN (SELECT name FROM reached WHERE name = origin)
    GROUP BY origin)
SELECT product, coalesce(final_name, product) AS final_product, net_sales::DOUBLE AS net_sales,
       (sum(net_sales) OVER (PARTITION BY coalesce(final_name, product)))::DOUBLE AS final_sales
FROM products LEFT JOIN ends USING (product) WHERE product IS NOT NULL"""
