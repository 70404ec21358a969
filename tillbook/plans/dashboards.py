"""Queries that reshape reports into chart data and publish them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs import publishing
from tillbook.operators import dashboard
from tillbook.plans import sql_fragments as sql
from tillbook.plans.reports import (
    PRODUCT_PRICE_STATS_SQL,
    REPORT_SELECTS,
    product_price_stats,
)
from tillbook.sources.tables import read_ledger, read_table
from tillbook.storage.exports import FILE_FORMATS
from tillbook.storage.scratch import new_scratch_path

_REPORTS = ", ".join(
    [
        sql.PRODUCTS_CTE,
        *(f"{name} AS ({select})" for name, select in REPORT_SELECTS.items()),
    ]
)

# SQL for the dashboard feed. The enclosing statement must define a ``lines`` relation.
FEED_SELECT = f"""
WITH {_REPORTS}
SELECT widget, page::BIGINT AS page, position::BIGINT AS position, chart, label, series, value FROM (
    SELECT 'W1', 1, 1, 'table', product, NULL::VARCHAR, NULL::DOUBLE FROM product_catalog
    UNION ALL SELECT 'W2', 1, 2, 'rose', product, 'units', units FROM units_ranking
    UNION ALL SELECT 'W3', 1, 3, 'zero_centered_bar', product, 'margin_pct', margin_pct FROM margin_by_product
    UNION ALL SELECT 'W4', 1, 4, 'line', week::VARCHAR, 'growth_pct', growth_pct FROM weekly_growth
    UNION ALL SELECT 'W5', 2, 0, 'indicator', 'average sale', 'avg_sale', avg_sale_rounded FROM average_sale
    UNION ALL SELECT 'W6', 2, 1, 'bar', weekday, 'line_count', line_count FROM sales_by_weekday
    UNION ALL SELECT 'W7', 2, 2, 'rose', product, 'profit', profit FROM profit_by_product
    UNION ALL SELECT 'W8', 2, 3, 'table', product, 'net_sales', net_sales FROM net_sales_by_product
    UNION ALL SELECT 'W9', 2, 4, 'radar', segment, unnest(['total_cost', 'net_sales', 'profit']),
                     unnest([total_cost, net_sales, profit]) FROM segment_comparison
) AS points(widget, page, position, chart, label, series, value)"""


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each product's price statistics into chart points."""
    report = product_price_stats(spark, data_dir)
    return dashboard.chart_series(
        report, "product", ["line_count", "avg_cost", "avg_price", "avg_profit"]
    )


CHART_SERIES_SQL = f"""
SELECT product AS label, unnest(['line_count', 'avg_cost', 'avg_price', 'avg_profit']) AS series,
       unnest([line_count, avg_cost, avg_price, avg_profit]) AS value
FROM ({PRODUCT_PRICE_STATS_SQL})"""


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart points for all nine widgets."""
    return dashboard.dashboard_feed(read_ledger(spark, data_dir))


DASHBOARD_FEED_SQL = f"WITH {sql.LINES_CTE} FROM ({FEED_SELECT})"


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard in every file format, and read the report measures back in long format."""
    root = new_scratch_path(spark, "publish")
    publications = [
        publishing.Publication(spark, f"{root}/{fmt}", "Sales", fmt)
        for fmt in FILE_FORMATS
    ]
    publishing.publish(
        dashboard.Dashboard.of(read_ledger(spark, data_dir)), *publications
    )

    def read_measures(report_name: str) -> DataFrame:
        format_dfs = (
            pub.read(report_name).withColumn("file_format", F.lit(pub.file_format))
            for pub in publications
        )
        report_df = reduce(DataFrame.union, format_dfs)
        if report_name == "average_sale":
            report_df = report_df.selectExpr("NULL AS key", "*")
        label_col, *measure_cols, _ = report_df.columns
        tagged_df = report_df.withColumn("report", F.lit(report_name))
        return dashboard.chart_series(
            tagged_df, label_col, measure_cols, by=["file_format", "report"]
        )

    return reduce(
        DataFrame.union, map(read_measures, dashboard.REPORT_SCHEMAS)
    ).withColumnRenamed("series", "measure")


PUBLISH_REPORTS_SQL = f"""
WITH {sql.LINES_CTE}, {_REPORTS}, figures(report, label, measure, value) AS (
    SELECT 'product_catalog', product, 'first_line_id', first_line_id::DOUBLE FROM product_catalog
    UNION ALL SELECT 'units_ranking', product, unnest(['units', 'rank']), unnest([units, rank]) FROM units_ranking
    UNION ALL SELECT 'margin_by_product', product, 'margin_pct', margin_pct FROM margin_by_product
    UNION ALL SELECT 'weekly_growth', week::VARCHAR, unnest(['sales', 'growth_pct']), unnest([sales, growth_pct])
              FROM weekly_growth
    UNION ALL SELECT 'average_sale', NULL, unnest(['line_count', 'avg_sale', 'avg_sale_rounded']),
                     unnest([line_count, avg_sale, avg_sale_rounded]) FROM average_sale
    UNION ALL SELECT 'sales_by_weekday', weekday, unnest(['line_count', 'rank']), unnest([line_count, rank])
              FROM sales_by_weekday
    UNION ALL SELECT 'profit_by_product', product, unnest(['profit', 'rank']), unnest([profit, rank])
              FROM profit_by_product
    UNION ALL SELECT 'net_sales_by_product', product, 'net_sales', net_sales FROM net_sales_by_product
    UNION ALL SELECT 'segment_comparison', segment,
                     unnest(['total_cost', 'net_sales', 'profit', 'avg_cost', 'avg_price']),
                     unnest([total_cost, net_sales, profit, avg_cost, avg_price]) FROM segment_comparison)
SELECT unnest(['parquet', 'json', 'csv']) AS file_format, * FROM figures"""


def widget_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each widget's rows as ordered JSON records, and read them back."""
    return publishing.export_widget_payloads(
        read_ledger(spark, data_dir), new_scratch_path(spark, "widgets"), "Sales"
    )


def shop_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one dashboard feed per shop in a single run, and read them back."""
    destination = new_scratch_path(spark, "shops")
    publishing.publish_shop_dashboards(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "shops"), destination
    )
    return publishing.read_shop_feeds(spark, destination)
