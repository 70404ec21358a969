"""Tests for the physical plan properties that the library relies on for performance at scale."""

import re

import pytest

import tillbook as tb
from tests.helpers import get_physical_plan
from tillbook.operators.dashboard import build_dashboard_summary
from tillbook.plans.catalog import QUERIES
from tillbook.sources.tables import read_ledger


def get_scanned_columns(df):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)", get_physical_plan(df))
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("product_catalog", ["line_id", "product"]),
        ("margin_by_product", ["product", "unit_price", "unit_cost"]),
        ("weekly_growth", ["invoice_date", "unit_price", "units"]),
        ("average_sale", ["unit_price", "units"]),
        ("sales_by_weekday", ["invoice_date"]),
    ],
)
def test_report_uses_single_column_pruned_scan(spark, odd_dir, name, columns):
    assert get_scanned_columns(QUERIES[name](spark, odd_dir)) == [columns]


def test_dashboard_summary_uses_two_column_pruned_scans(spark, odd_dir):
    product_columns, daily_columns = get_scanned_columns(
        build_dashboard_summary(read_ledger(spark, odd_dir))
    )
    assert "invoice_date" not in product_columns and daily_columns == [
        "invoice_date",
        "unit_price",
        "units",
    ]


def test_clean_sales_runs_in_single_codegen_stage(spark, odd_dir):
    operators = [
        node
        for node in get_physical_plan(
            tb.clean_sales(read_ledger(spark, odd_dir))
        ).split("+- ")
        if "FileScan" not in node
    ]
    assert all(operator.startswith("*(1)") for operator in operators)


def test_names_are_normalized_after_aggregation_even_with_filter(spark, odd_dir):
    def get_pre_shuffle_plan(transform):
        report_df = tb.product_price_stats(
            transform(read_ledger(spark, odd_dir))
        ).filter("product = 'falda'")
        return get_physical_plan(report_df).rsplit("Exchange", 1)[1]

    assert "translate" in get_pre_shuffle_plan(tb.clean_sales)
    assert "translate" not in get_pre_shuffle_plan(tb.spelling_totals)


@pytest.mark.parametrize(
    ("name", "selections"),
    [
        ("filter_products", 2),
        ("weekly_best_and_worst", 1),
        ("approx_best_sellers", 1),
        ("price_elasticity", 1),
    ],
)
def test_filters_do_not_repeat_name_normalization(spark, odd_dir, name, selections):
    assert (
        get_physical_plan(QUERIES[name](spark, odd_dir)).count("lower(") == selections
    )


def test_sign_filters_are_pushed_down_to_scan(spark, odd_dir):
    assert "PushedFilters: [Or(IsNull(unit_price)" in get_physical_plan(
        QUERIES["drop_negative_lines"](spark, odd_dir)
    )


def test_weekly_ranking_applies_window_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(QUERIES["weekly_best_and_worst"](spark, odd_dir)),
    )
