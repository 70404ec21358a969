import json
import math

import pytest

from tests.helpers import assert_same_rows, connect_duckdb, create_df, ledger, rows
from tillbook.operators.dashboard import REPORT_SCHEMAS, chart_series
from tillbook.plans import dashboards, sql_fragments
from tillbook.plans.catalog import get_sql_statement


def test_chart_series_handles_arbitrary_column_names(spark):
    report_df = create_df(spark, "a string, b int, c int, d int", [("x", 1, None, 7)])
    report_df = report_df.toDF("the `key`", "avg. price", "value", "a.b")
    points_df = chart_series(
        report_df, "the `key`", ["avg. price", "value"], by=["a.b"]
    )
    assert rows(points_df) == [(7, "x", "avg. price", 1), (7, "x", "value", None)]


def test_widget_payloads_match_ordered_report_rows(spark, as_if_large, odd_dir):
    widget_specs = {
        "W1": ("product_catalog", "product", "first_line_id"),
        "W2": ("units_ranking", "product AS name, units AS value", "rank"),
        "W3": ("margin_by_product", "product AS name, margin_pct", "product"),
        "W4": ("weekly_growth", "*", "week"),
        "W5": ("average_sale", "avg_sale_rounded AS value", "value"),
        "W6": ("sales_by_weekday", "weekday, line_count", "rank"),
        "W7": ("profit_by_product", "product AS name, profit AS value", "rank"),
        "W8": ("net_sales_by_product", "*", "product"),
        "W9": ("segment_comparison", "* RENAME (segment AS name)", "segment DESC"),
    }
    expected = {}
    with connect_duckdb(odd_dir) as connection:
        for widget, (report_name, columns, order_by) in widget_specs.items():
            relation = connection.sql(
                f"SELECT {columns} FROM ({get_sql_statement(report_name)}) ORDER BY {order_by}"
            )
            for row_number, row in enumerate(relation.fetchall(), 1):
                values = [None if value == math.inf else value for value in row]
                expected[widget, row_number] = dict(
                    zip(relation.columns, values, strict=True)
                )

    exported = rows(dashboards.widget_payloads(spark, odd_dir))
    assert len(exported) == len(expected)
    assert {
        (widget, row_number): json.loads(payload)
        for widget, row_number, payload in exported
    } == expected


def test_shop_dashboards_compute_feed_per_shop(spark, odd_dir):
    expected = []
    with connect_duckdb(odd_dir) as connection:
        for shop in connection.sql(
            "SELECT shop_id, dashboard_name FROM shops"
        ).fetchall():
            shop_lines_sql = sql_fragments.cleaned_lines_subquery(
                f"(FROM invoice_lines WHERE shop_id = {shop[0]})"
            )
            shop_feed = connection.sql(
                f"WITH lines AS {shop_lines_sql} FROM ({dashboards.FEED_SELECT})"
            )
            expected += [shop + row for row in shop_feed.fetchall()]
    assert_same_rows(rows(dashboards.shop_dashboards(spark, odd_dir)), expected)
