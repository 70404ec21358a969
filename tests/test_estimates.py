"""Check that approximate query results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.helpers import assert_same_rows, connect_duckdb, rows
from tillbook import average_sale
from tillbook.jobs.ledgers import store_sampled_ledger
from tillbook.operators.approximate import estimate_monthly_sales, sample_purchases
from tillbook.plans import estimates
from tillbook.plans.sql_fragments import LINES_CTE
from tillbook.sources.tables import read_ledger


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.01"


def query_exact_results(data_dir, select_sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"WITH {LINES_CTE} {select_sql}").fetchall()


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = query_exact_results(
        data_dir,
        """SELECT ['shop_month', 'shop', 'month', 'total'][1 + grouping(shop_id, month_start)], shop_id, month_start,
                  count(*), count(DISTINCT invoice_id), count(DISTINCT product)
           FROM lines WHERE sale_day IS NOT NULL GROUP BY CUBE (shop_id, month_start)""",
    )
    estimated = {
        row[:4]: row[4:]
        for row in rows(estimates.approx_invoice_counts(spark, data_dir))
    }
    assert estimated.keys() == {row[:4] for row in exact}
    for row in exact:
        assert estimated[row[:4]] == pytest.approx(row[4:], rel=0.03)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = dict(
        query_exact_results(
            data_dir,
            "SELECT product, list(line_total::DOUBLE) FROM lines WHERE line_total IS NOT NULL GROUP BY ALL",
        )
    )
    estimated = rows(estimates.approx_sale_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimated} == {
        product: len(values) for product, values in exact.items()
    }
    for product, count, *quantiles in estimated:
        values, tolerance = sorted(exact[product]), 0.001 * count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_best_sellers_are_within_tolerance(spark, data_dir, as_if_large):
    exact = dict(
        query_exact_results(
            data_dir,
            "SELECT product, count(*) FROM lines WHERE product IS NOT NULL GROUP BY ALL",
        )
    )
    exact_total = sum(exact.values())
    estimated = rows(estimates.approx_best_sellers(spark, data_dir))
    assert {
        product for product, count in exact.items() if count >= 0.005 * exact_total
    } <= {row[0] for row in estimated}
    for product, approx_lines, total_lines in estimated:
        assert total_lines == exact_total and exact[product] >= 0.004 * exact_total
        assert abs(approx_lines - exact[product]) <= 0.001 * exact_total


def test_approx_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 200 = 0 THEN 'on the border' WHEN id % 256 = 1 THEN 'below it' ELSE string(id) END"
    lines_df = spark.range(400_000).selectExpr(f"{product_expr} AS product")
    ((product, approx_lines, total_lines),) = rows(
        estimates.approximate.approx_best_sellers(lines_df)
    )
    assert (product, total_lines) == ("on the border", 400_000) and abs(
        approx_lines - 2000
    ) <= 400


def test_sample_contains_complete_purchases_and_estimates_monthly_sales(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    sample_df = store_sampled_ledger(read_ledger(spark, data_dir), str(tmp_path))
    sampled_ids = {line_id for (line_id,) in rows(sample_df, "line_id")}
    assert {
        row[0]
        for row in rows(
            sample_purchases(read_ledger(spark, data_dir).repartition(7, "product"))
        )
    } == sampled_ids
    assert average_sale(sample_df).first().line_count == len(sampled_ids)

    purchases = query_exact_results(
        data_dir,
        """SELECT month_start, coalesce(sum(line_total), 0)::DOUBLE, list(line_id) FROM lines WHERE sale_day IS NOT NULL
           GROUP BY month_start, invoice_id, if(invoice_id IS NULL, line_id, NULL)""",
    )
    assert all(
        sampled_ids.issuperset(ids) or sampled_ids.isdisjoint(ids)
        for _, _, ids in purchases
    )
    sampled_purchases = [
        (month, value) for month, value, ids in purchases if ids[0] in sampled_ids
    ]
    assert len(sampled_purchases) == pytest.approx(len(purchases) / 10, rel=0.1)

    by_month = {
        month: [value for sale_month, value in sampled_purchases if sale_month == month]
        for month, _ in sampled_purchases
    }
    expected = [
        (month, len(x), 10 * sum(x), math.sqrt(90 * math.sumprod(x, x)))
        for month, x in by_month.items()
    ]
    assert_same_rows(rows(estimate_monthly_sales(sample_df)), expected)
    exact = {
        month: sum(value for sale_month, value, _ in purchases if sale_month == month)
        for month in by_month
    }
    within_bounds = [
        abs(estimate - exact[month]) <= 3 * std_error
        for month, _, estimate, std_error in expected
    ]
    assert sum(within_bounds) >= 0.75 * len(within_bounds)
