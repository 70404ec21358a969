"""Edge-case tests for named queries, using small tables and hand-calculated expected results."""

from datetime import date, datetime
from math import inf, log

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    HEADER,
    arrow_table,
    assert_same_rows,
    line,
    with_line_ids,
    rows,
)
from tillbook.plans.catalog import QUERIES

JAN, FEB, MAR, APR, MAY = (date(2023, month, 1) for month in range(1, 6))


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, lines, expected, **tables):
        for name, records in {"invoice_lines": with_line_ids(lines), **tables}.items():
            pq.write_table(arrow_table(name, records), tmp_path / f"{name}.parquet")
        assert_same_rows(rows(QUERIES[query](spark, str(tmp_path))), expected)

    return assert_query_result


def make_correction(correction_id, line_id, kind, changed_at, **fields):
    return line(
        **fields,
        correction_id=correction_id,
        line_id=line_id,
        change_kind=kind,
        changed_at=changed_at,
    )


def test_normalizes_product_spellings(check):
    names = ["ﬁno", "ﬁno", " ＦINO\t", "weiß", "外套", "", None, "a  b"]
    merged = [
        ("ﬁno", "fino", 2, 2),
        (" ＦINO\t", "fino", 1, 2),
        ("外套", "", 1, 2),
        ("", "", 1, 2),
    ]
    unmerged = [("weiß", "wei", 1, 1), (None, None, 1, 1), ("a  b", "a  b", 1, 1)]
    check("normalize_product", map(line, names), merged + unmerged)


def test_line_is_late_after_more_than_seven_calendar_days(check):
    lines = [
        line(received_at=datetime(2023, 1, 9, 23, 59)),
        line(received_at=datetime(2023, 1, 10)),
        line(day="2023-01-02 23:00:00"),
        line(day="2023-01-03"),
        line(None, None, None, None, None, None, shop_id=None),
        line("外套", -1, -1, -1, "2023-02-30", shop_id=9),
    ]
    expected = [
        (1, "Uno", 4, *[0] * 11, 1, 1),
        (None, None, 1, *[1] * 6, *[0] * 7),
        (9, None, 1, *[0] * 6, *[1] * 5, 0, 0),
    ]
    check(
        "ledger_quality_profile",
        lines,
        expected,
        shops=[(1, "Uno", None, None), (2, "Dos", None, None)],
    )


def test_line_is_negative_if_any_value_is_negative(check):
    lines = [
        line(units=5),
        line(price=-10),
        line(price=-10, units=-2),
        line(price=None, units=-1),
        line(None, cost=-4),
    ]
    check(
        "negative_policy_comparison",
        lines,
        [("polo", 3, 80.0, 50.0, 20.0), (None, 0, 10.0, 10.0, 10.0)],
    )


def test_duplicate_detection_ignores_spelling_date_format_and_shop_but_not_sign(check):
    lines = [
        line(),
        line(" POLO", day="2023-01-02T00:00:00", shop_id=2),
        line(),
        line(price=-10, units=-1),
    ]
    lines += [line(invoice=None)] * 2 + [
        line(None, None, day="never"),
        line(None, None, day=None),
    ]
    check(
        "repeated_lines", lines, [(1, "T-1", "polo", 3, 20.0), (7, "T-1", None, 2, 0.0)]
    )


def test_below_cost_sales_exclude_sales_at_cost(check):
    lines = [
        line(cost=10),
        line(cost=13, units=-2),
        line(cost=16),
        line(cost=99, units=0),
        line(cost=None),
    ]
    check("below_cost_sales", [*lines, line("top")], [("polo", 2, 0.4, 12.0, 2)])


def test_cost_at_exactly_three_times_median_is_not_an_outlier(check):
    lines = [line(cost=cost) for cost in (1.99, 2, 5, 5, 5, 7, 7, 7, 18, 18.01, 0, -50)]
    small_sample = [line("top", cost=cost) for cost in (*[1] * 8, 99)]
    check(
        "cost_outliers",
        lines + small_sample,
        [(1, "polo", 1.99, 6.0, 1.99 / 6), (10, "polo", 18.01, 6.0, 18.01 / 6)],
    )


def test_refunds_increase_invoice_totals(check):
    lines = [
        line(units=2),
        line("Polo", -10, 0, -1, "2023-01-01"),
        line("", None, day="x"),
        line(None, cost=None),
    ]
    lines += [line(invoice="t-1", day=None), line(invoice=None)]
    check(
        "invoice_totals",
        lines,
        [("T-1", JAN, 4, 2, 1, 5, 40.0, 22.0), ("t-1", None, 1, 1, 0, 1, 10.0, 6.0)],
    )


def test_invoice_number_gaps_can_span_buckets(check):
    invoices = [
        "A-4094",
        "A-004097",
        "A-20000",
        "B-4095",
        "B-4096",
        "B-1-7",
        "B-1-9",
        "B-x",
        f"B-{'1' * 19}",
        None,
    ]
    expected = [("A", 4095, 4096, 2), ("A", 4098, 19999, 15902), ("B-1", 8, 8, 1)]
    check(
        "invoice_number_gaps", [line(invoice=invoice) for invoice in invoices], expected
    )


def test_refunds_are_allocated_to_sales_in_arrival_order(check):
    lines = [
        line(units=2),
        line("POLO"),
        line(price=-10, units=-1, received_at=datetime(2023, 2, 1)),
    ]
    lines += [
        line(price=-10, units=-3),
        line(price=-11, units=-1),
        line(None),
        *[line(None, -10, units=-1)] * 2,
    ]
    orphans = [(line_id, None, 0, 1, "orphan") for line_id in (5, 7, 8)]
    check(
        "match_refunds",
        lines,
        [(3, 1, 3, 4, "excess"), (4, 1, 3, 3, "covered"), *orphans],
    )


def test_best_and_worst_rankings_break_ties_by_name_ascending(check):
    units_by_product = {
        "a": 2,
        "b": 2,
        "c": 2,
        "d": 2,
        "e": 2,
        "": None,
        "z": -9,
        None: 99,
    }
    first_by_side = {"best": [("z", 9)], "worst": [("", 0)]}
    expected = [
        (date(2023, 1, 2), side, rank, *product)
        for side, first in first_by_side.items()
        for rank, product in enumerate(
            [*first, ("a", 2), ("b", 2), ("c", 2), ("d", 2)], 1
        )
    ]
    lines = [
        line(name, units=units, day="2023-01-08")
        for name, units in units_by_product.items()
    ]
    check("weekly_best_and_worst", lines, expected)


def test_growth_skips_weeks_without_lines_and_is_infinite_after_zero(check):
    mondays = [date(2023, 1, day) for day in (2, 9, 23, 30)]
    lines = [
        line(price=price, day=str(day))
        for price, day in zip((0, 0, 8, 6), mondays, strict=True)
    ]
    metrics = zip(
        mondays,
        (0.0, 0.0, 8.0, 6.0),
        [None, *mondays[:3]],
        (0.0, 0.0, inf, -25.0),
        strict=True,
    )
    check("product_weekly_growth", lines, [("polo", *week) for week in metrics])


def test_week_53_uses_iso_year_and_has_no_prior_year_match(check):
    lines = [
        line("vestido", day="2021-01-03"),
        line(day="2019-12-30"),
        line(price=15, day="2021-01-04"),
    ]
    lines += [line("falda", 0, day="2021-01-04"), line("falda", day="2022-01-09")]
    expected = [
        *((segment, 2020, 53, 10.0, None, None) for segment in ("upper", "lower")),
        ("upper", 2020, 1, 10.0, None, None),
        ("upper", 2021, 1, 15.0, 10.0, 50.0),
        ("lower", 2021, 1, 0.0, None, None),
        ("lower", 2022, 1, 10.0, 0.0, None),
    ]
    check("year_over_year_sales", lines, expected)


def test_moving_average_covers_28_calendar_days(check):
    lines = [
        line(price=price, day=f"2023-01-{day:02}", shop_id=None)
        for price, day in ((28, 1), (56, 28), (84, 29))
    ]
    metrics = [(1, 28.0, 28.0, 1.0), (28, 56.0, 84.0, 3.0), (29, 84.0, 168.0, 5.0)]
    check(
        "daily_running_sales",
        lines,
        [(None, date(2023, 1, day), *amounts) for day, *amounts in metrics],
    )


def test_products_count_as_returning_after_month_without_sales(check):
    products_by_month = {JAN: "ab", FEB: "bc", APR: "bd"}
    lines = [
        line(name, day=str(month))
        for month, names in products_by_month.items()
        for name in names
    ]
    check(
        "catalog_changes_by_month",
        lines,
        [(JAN, 2, 2, 0, 0, 0), (FEB, 2, 1, 1, 0, 1), (APR, 2, 1, 0, 1, 0)],
    )


def test_rollup_distinguishes_null_district_from_subtotal(check):
    one_line_totals = (1, 1, 10.0, 6.0)
    two_line_totals = (2, 2, 20.0, 12.0)
    expected = [
        ("month", None, 1, JAN, *one_line_totals),
        ("month", None, None, None, *one_line_totals),
        ("shop", None, 1, None, *one_line_totals),
        ("shop", None, None, None, *one_line_totals),
        ("district", None, None, None, *two_line_totals),
        ("total", None, None, None, *two_line_totals),
    ]
    check(
        "shop_period_rollup",
        [line(), line(day=None, shop_id=None)],
        expected,
        shops=[(1, "Uno", None, None)],
    )


def test_best_weekday_breaks_ties_by_earliest_day(check):
    lines = [
        line("vestido", day="2023-01-08"),
        line("falda", None, day="2023-01-03"),
        line(None),
        line(day=None),
    ]
    expected = [
        (1, "lower", 0, 1, 0, 0, 0, 0, 1, "Tuesday", 0.5),
        (1, "upper", 0, 0, 0, 0, 0, 0, 1, "Sunday", 1.0),
    ]
    check("segment_weekday_mix", lines, expected)


def test_scorecard_counts_exclude_null_invoices_and_shops(check):
    lines = [
        line(units=2),
        line("Polo", cost=None, day="2023-02-01", invoice=None, shop_id=None),
        line(None, day="x"),
    ]
    expected = [
        ("polo", 2, 1, 1, 3, 30.0, 12.0, 80, 0.75, date(2023, 1, 2), FEB),
        (None, 1, 1, 1, 1, 10.0, 6.0, 60, 0.25, None, None),
    ]
    check("product_scorecard", lines, expected)


def test_warehouse_quantities_are_truncated_per_line(check):
    items = [
        (1, part, quantity, None)
        for part, quantity in ((1, 2.9), (1, -1.9), (1, inf), (2, 1.0), (9, 4.0))
    ]
    expected = [("polo", 4, 4, 8.03, 8.03 / 4, 1), (None, 1, 4, 0.0, 0.0, 2)]
    check(
        "warehouse_product_report",
        [],
        expected,
        lineitem=items,
        part=[(1, "Polo", 1.005), (2, " polo", -5.0)],
    )


def test_inverted_empty_segment_matches_all_non_null_products(check):
    skirts = ["FALDA", "falda", None]
    segments = [
        (1, "all", None, True, None),
        (2, "legs", 1, False, skirts),
        (3, "none", 1, False, []),
    ]
    expected = [
        (1, "all", 2, 8.0, 50.0, 12.0, 4.0, 20.0),
        (2, "legs", 1, 8.0, 20.0, 12.0, 4.0, 10.0),
        (3, "none", 0, 0.0, 0.0, 0.0, None, None),
    ]
    lines = [line("Falda", units=2), line("falda larga", 30, None), line(None)]
    check("custom_segment_comparison", lines, expected, product_segments=segments)


def test_cyclic_segments_count_each_line_once(check):
    segments = [
        (1, "a", 2, False, ["x"]),
        (2, "b", 1, False, ["x", "y"]),
        (3, "c", 2, True, ["x", "z"]),
    ]
    expected = [
        (1, 3, 2, 3, 30.0),
        (2, 3, 2, 3, 30.0),
        (3, 1, 1, 2, 20.0),
        (4, 1, 0, 0, 0.0),
    ]
    lines = [line("x"), line("y", units=2), line("z", units=4), line(None)]
    check(
        "segment_tree_rollup",
        lines,
        expected,
        product_segments=[*segments, (4, "lost", 77, False, None)],
    )


def test_rename_chain_resolves_to_smallest_name_in_cycle(check):
    mappings = [
        ("a", "Y", FEB),
        ("a", "b", JAN),
        ("y", "z", JAN),
        ("z", "x", JAN),
        ("x", "y", JAN),
        ("b", "", FEB),
    ]
    renames = [(rename_id, *mapping) for rename_id, mapping in enumerate(mappings)]
    expected = [("a", "x", 10.0, 20.0), ("z", "x", 10.0, 20.0), ("b", "b", 10.0, 10.0)]
    check(
        "resolve_product_renames",
        map(line, ["a", "z", "b", None]),
        expected,
        product_renames=renames,
    )


def test_publication_cutoff_is_exclusive(check):
    cutoff = datetime(2022, 7, 4)
    before_cutoff = datetime(2022, 7, 3, 23, 59, 59)
    arrivals = enumerate([before_cutoff, before_cutoff, cutoff])
    lines = [
        line(day="2022-06-06", received_at=received_at, shop_id=shop_id)
        for shop_id, received_at in arrivals
    ]
    corrections = [
        make_correction(
            1, 1, "upsert", before_cutoff, price=99, day="2022-06-06", shop_id=0
        ),
        make_correction(2, 2, "upsert", cutoff, day="2022-06-13"),
    ]
    expected = [
        (1, date(2022, 6, 6), 1, 0, 10.0, 0.0, -10.0),
        (1, date(2022, 6, 13), 0, 1, 0.0, 10.0, 10.0),
        (2, date(2022, 6, 6), 0, 1, 0.0, 10.0, 10.0),
    ]
    check("restate_weekly_sales", lines, expected, line_corrections=corrections)


def test_consolidation_applies_source_specific_parsing(check):
    bodies = [
        "A,superseded,2023-01-02,1,1,1",
        "A,Polo,2023-02-02,10,4,-2\nA,polo,02/02/2023,10,4,1",
    ]
    files = [
        (file_id, 1, "a.csv", datetime(2023, 3, 1), f"{HEADER}\n{body}")
        for file_id, body in enumerate(bodies)
    ]
    legacy = [
        ("A", name, day, 1.005, None, 1, None)
        for name, day in (("Polo", "03/04/2023"), ("POLO", "13/03/2023"))
    ]
    expected = [
        ("main", JAN, 2, 1, 2, 20.0, 12.0),
        ("csv", FEB, 1, 1, 2, 20.0, 12.0),
        ("csv", None, 1, 1, 1, 10.0, 6.0),
        ("legacy", MAR, 2, 1, 2, 2.02, 0.0),
    ]
    check(
        "consolidate_ledgers",
        [line(), line(None)],
        expected,
        ledger_files=files,
        legacy_ledger=legacy,
    )


def test_elasticity_is_minus_one_when_price_halves_and_units_double(check):
    def make_sales(name):
        return [line(name, 8, units=1), line(name, 4, units=2)] * 15

    lines = [
        *make_sales("polo"),
        line(price=-4, units=-9),
        *make_sales("too few")[1:],
        *[line("one price", units=2)] * 30,
    ]
    check("price_elasticity", lines, [("polo", 30, -1.0, log(8), 1.0)])


def test_month_without_sales_does_not_split_price_period(check):
    prices_by_month = {JAN: [10, 10, 7, 12], MAR: [10, 8], APR: [9], MAY: [10]}
    lines = [
        line(price=price, units=2, day=str(month))
        for month, prices in prices_by_month.items()
        for price in prices
    ]
    expected = [
        ("polo", JAN, APR, 10.0, 12, 4, 10.0),
        ("polo", APR, MAY, 9.0, 2, 0, 0.0),
        ("polo", MAY, None, 10.0, 2, 0, 0.0),
    ]
    check(
        "regular_price_history",
        [*lines, line(price=-5, units=-1, day=str(FEB)), line(None)],
        expected,
    )


def test_corrections_can_create_duplicates_and_leave_a_month_empty(check):
    lines = [
        line(),
        line(price=11),
        line(price=-10, cost=0, units=-1),
        line(day="2023-02-01"),
    ]
    lines += [line(invoice=None)] * 2
    corrections = [
        make_correction(1, 2, "upsert", datetime(2023, 3, 1)),
        make_correction(2, 4, "delete", datetime(2023, 3, 1)),
    ]
    expected = [
        (1, JAN, 51.0, -1.0, 10.0, 10.0, 4, 20.0),
        (1, FEB, 10.0, -10.0, 0.0, 0.0, 0, 0.0),
    ]
    check("close_monthly_sales", lines, expected, line_corrections=corrections)


def test_redelivery_is_compared_with_previous_readable_delivery(check):
    spanish_header = (
        "producto,num_factura,fecha_factura,precio_venta,precio_coste,unidades_vendidas"
    )
    contents = [
        f"{HEADER}\nA,x\nA,x\nB,y",
        "",
        f'{spanish_header}\r\n"y",B\r\nx,A\r\nx,A',
        f"{HEADER}\nA,x\nB,Y",
        HEADER,
    ]
    files = [
        (file_id, 1, "a.csv", datetime(2023, 3, 1), content)
        for file_id, content in enumerate(contents)
    ]
    diffs = [
        (3, "A", "x", 2, 1),
        (3, "B", "y", 1, 0),
        (3, "B", "Y", 0, 1),
        (4, "A", "x", 1, 0),
        (4, "B", "Y", 1, 0),
    ]
    expected = [
        (file_id, file_id - 1, invoice, name, *[None] * 4, *counts)
        for file_id, invoice, name, *counts in diffs
    ]
    check(
        "redelivery_changes",
        [],
        expected,
        ledger_files=[*files, (9, 2, "a.csv", datetime(2023, 4, 1), HEADER)],
    )
