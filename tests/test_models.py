"""Tests for the models on held-out data and on cases with known results."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_df,
    ledger,
    line,
    to_decimal,
    rows,
)
from tillbook import clean_sales
from tillbook.models.costs import estimate_missing_costs
from tillbook.models.entry_errors import detect_entry_errors
from tillbook.models.forecast import forecast_weekly_units
from tillbook.models.garments import classify_product_segment
from tillbook.models.seasons import cluster_product_seasons
from tillbook.plans import models
from tillbook.plans.sql_fragments import LINES_CTE
from tillbook.sources.tables import read_ledger

CUTOFF = date(2022, 11, 7)


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.1"


def test_forecast_outperforms_last_year_baseline(spark, data_dir):
    forecast_df = models.forecast_weekly_units(spark, data_dir)
    expected_sql = f"""
        WITH {LINES_CTE},
        weeks AS (SELECT product, week_start, sum(units)::BIGINT AS units FROM lines GROUP BY ALL),
        wanted AS (
            SELECT product, DATE '{CUTOFF}' + 7 * unnest(range(8))::INTEGER AS week_start FROM lines
            WHERE product IS NOT NULL AND DATE '{CUTOFF}' - sale_day BETWEEN 1 AND 56 GROUP BY product)
        SELECT wanted.*, coalesce(now.units, 0) AS actual_units, coalesce(was.units, 0) AS last_year_units
        FROM wanted LEFT JOIN weeks AS now USING (product, week_start)
        LEFT JOIN weeks AS was ON was.product = wanted.product AND was.week_start = wanted.week_start - 364"""
    assert_matches_sql(forecast_df.drop("forecast_units"), expected_sql, data_dir)

    actual, last_year, predicted = np.array(
        rows(forecast_df, "actual_units", "last_year_units", "forecast_units")
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert abs(predicted - actual).sum() < 0.8 * abs(last_year - actual).sum()


def test_forecast_is_robust_to_mistyped_years(spark, data_dir):
    def run_forecast(lines_df):
        result = forecast_weekly_units(clean_sales(lines_df), CUTOFF)
        return np.array(
            rows(result, "actual_units", "last_year_units", "forecast_units")
        ).T

    one_year_df = read_ledger(spark, data_dir).filter(
        "received_at >= TIMESTAMP_NTZ '2021-11-01'"
    )
    actual, last_year, predicted = run_forecast(one_year_df)
    assert abs(predicted - actual).sum() < abs(last_year - actual).sum()

    valid_dates_df = one_year_df.filter("invoice_date >= '2021-11-01'")
    mistyped_df = valid_dates_df.union(ledger(spark, [line(day="2012-11-05")]))
    assert run_forecast(mistyped_df)[2].sum() == pytest.approx(
        run_forecast(valid_dates_df)[2].sum(), rel=0.01
    )


def test_forecast_captures_seasonality_and_ignores_outliers_and_future_data(spark):
    def make_week_lines(week_offset, line_count):
        return [
            line(units=2, day=str(CUTOFF + timedelta(weeks=week_offset)))
        ] * line_count

    def run_forecast(lines):
        result = forecast_weekly_units(clean_sales(ledger(spark, lines)), CUTOFF)
        return [
            row[2]
            for row in sorted(rows(result, "product", "week_start", "forecast_units"))
        ]

    history = [
        row
        for week in range(-120, 0)
        for row in make_week_lines(week, 300 if week % 52 == 2 else 40)
    ]
    history += [
        line("uncounted", units=None, day="2022-11-06"),
        line(None, day="2022-11-06"),
        line(day="2022-11-31"),
    ]
    units = run_forecast(history)

    assert (
        units[0] == pytest.approx(80, rel=0.3)
        and units[2] > 4 * units[0]
        and units[8:] == [0] * 8
    )
    assert run_forecast(history + make_week_lines(0, 999)) == units
    assert sum(
        run_forecast(history + make_week_lines(-3, 5000) + make_week_lines(-100, 5000))
    ) < 1.5 * sum(units)


def test_segment_classifier_accuracy_on_test_split(spark, data_dir):
    test_rows = rows(
        models.classify_product_segment(spark, data_dir).filter("split = 'test'"),
        "label",
        "predicted",
    )
    assert len(test_rows) > 300
    assert sum(label == predicted for label, predicted in test_rows) >= 0.92 * len(
        test_rows
    )


def test_segment_classifier_uses_latest_valid_label_and_trains_only_before_cutoff(
    spark,
):
    before_cutoff = date(2022, 1, 1)
    after_cutoff = date(2022, 12, 1)
    labels = [
        (1, "FALDA roja", "upper", before_cutoff),
        (2, "Falda roja", "lower", before_cutoff),
        (3, "Falda roja", "?", after_cutoff),
        (4, "Gorra azul", "other", before_cutoff),
        (5, "Gorra gris", "lower", before_cutoff),
        (6, "Gorra gris", "both", after_cutoff),
    ]
    sales = clean_sales(
        ledger(
            spark,
            [
                line(name)
                for name in ("Falda roja", "Fald. verde", "Gorra gris", "", None)
            ],
        )
    )
    assert set(
        rows(
            classify_product_segment(
                sales, create_df(spark, "product_labels", labels), CUTOFF
            )
        )
    ) == {
        ("falda roja", "lower", "train", "lower"),
        ("fald. verde", None, "unlabelled", "lower"),
        ("gorra gris", "both", "test", "other"),
    }
    untrained_df = classify_product_segment(
        sales, create_df(spark, "product_labels", labels[5:]), CUTOFF
    )
    assert rows(untrained_df, "predicted") == [("upper",)] * 3


def test_estimated_costs_are_close_to_actual_costs(spark, data_dir):
    estimates_df = models.estimate_missing_costs(spark, data_dir)
    is_close = F.abs(F.col("estimated_cost") - F.col("unit_cost")) <= 0.1 * F.col(
        "unit_cost"
    )
    counts_df = estimates_df.groupBy("split").agg(
        F.count("*"), F.count_if(F.col("estimated_cost") > 0), F.count_if(is_close)
    )
    (_, num_missing, num_missing_positive, _), (
        _,
        num_test,
        num_test_positive,
        num_close,
    ) = sorted(rows(counts_df))
    assert (num_missing_positive, num_test_positive) == (num_missing, num_test)
    assert num_close >= 0.9 * num_test


def test_cost_model_trains_only_on_valid_lines_before_cutoff(spark):
    before_cutoff = {"received_at": datetime(2022, 11, 6, 23, 59, 59)}
    target_lines = [
        line("POLO", -10, 0, **before_cutoff),
        line(cost=70),
        line("new", 50, None),
        line(None, 20, -1),
    ]
    target_lines += [line(price=0, cost=None)]
    training_lines = [line(cost=cost, **before_cutoff) for cost in (4, 4, 999)]
    estimates = sorted(
        rows(
            estimate_missing_costs(ledger(spark, target_lines + training_lines), CUTOFF)
        )
    )
    assert [row[:3] for row in estimates] == [
        (1, "missing", 0),
        (2, "test", 70),
        (3, "missing", None),
        (4, "missing", -1),
    ]
    assert [row[3] for row in estimates] == pytest.approx([4, 4, 20, 8], rel=0.001)
    assert (
        rows(
            estimate_missing_costs(ledger(spark, target_lines), CUTOFF),
            "estimated_cost",
        )
        == [(None,)] * 4
    )


def test_season_clusters_are_compact_and_deterministic(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    with connect_duckdb(data_dir) as connection:
        month_sums = ", ".join(
            f"coalesce(sum(units) FILTER (month(sale_day) = {month}), 0)"
            for month in range(1, 13)
        )
        query = f"SELECT product, [{month_sums}] AS sold FROM lines WHERE product IS NOT NULL GROUP BY product"
        units = dict(
            connection.sql(
                f"WITH {LINES_CTE} {query} HAVING list_sum(sold) >= 100"
            ).fetchall()
        )
    result = rows(models.cluster_product_seasons(spark, data_dir))
    assert {row[:3] for row in result} == {
        (name, sum(sold), sold.index(max(sold)) + 1) for name, sold in units.items()
    }

    profiles = np.array([np.divide(units[row[0]], row[1]) for row in result])
    clusters = np.array([row[3] for row in result])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), clusters]
    assert [row[4] for row in result] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert (assigned_distances**2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(
        rows(
            cluster_product_seasons(
                read_ledger(spark, data_dir).repartition(5, "invoice_id")
            )
        ),
        result,
    )


def test_fewer_products_than_clusters(spark):
    assert rows(cluster_product_seasons(ledger(spark, [line(units=100)]))) == [
        ("polo", 100, 1, 0, 0.0)
    ]


def test_detects_injected_entry_errors_without_false_positives(spark):
    # Generate synthetic sales with legitimate discounts and delays, then inject data entry errors.
    rng = random.Random(12)
    lines = []
    for index in range(3000):
        product_id, day = rng.randrange(1, 30), datetime(2022, 1, 1) + timedelta(
            days=index // 10
        )
        price = round(product_id * 7 * rng.choice([1, 1, 1, 0.8, 0.5]), 2)
        received_at = day + timedelta(days=rng.choice([0] * 9 + [6]))
        line_args = (
            f"Model {product_id}",
            price,
            product_id * 3,
            rng.randint(1, 3),
            f"{day:%F}",
            f"T-{index // 3}",
        )
        lines.append(line(*line_args, received_at=received_at))
    lines += [
        line("Model 1", 7, 3, units, invoice="wholesale") for units in (48, 60, 36)
    ]
    lines += [line("Free bag", 0, 0, units) for units in [1] * 9 + [-1]]
    lines += [
        line("Model 1", -7, 0, -1, "2022-01-01"),
        line(None, None, None, None, None, None),
        line("rare", 9000, 1),
    ]

    corruptions = [
        ("unit_price", lambda price: price * 10),
        ("unit_price", lambda price: round(price / 10, 2)),
        ("unit_cost", lambda _: to_decimal(999)),
        ("units", lambda units: units * 11),
        ("invoice_date", lambda day: day.replace("2022", "2032")),
        ("invoice_date", lambda day: day.replace("2022", "2021")),
        ("invoice_date", lambda _: "2022-02-30"),
        ("unit_price", lambda price: -price),
        ("unit_price", lambda _: to_decimal(0)),
        ("units", lambda units: -units),
    ]
    injected = {}
    for invoice, (field, corrupt) in zip(
        rng.sample(range(1000), 50), corruptions * 5, strict=True
    ):
        lines[3 * invoice][field] = corrupt(lines[3 * invoice][field])
        injected[3 * invoice + 1] = field

    detected = detect_entry_errors(ledger(spark, lines)).collect()
    assert {row.line_id: row.field for row in detected} == injected
    assert [
        row.rank for row in sorted(detected, key=lambda row: (-row.factor, row.line_id))
    ] == list(range(1, 51))
    assert Counter(row.entered for row in detected)["999.00"] == 5
