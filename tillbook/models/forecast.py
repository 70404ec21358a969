"""Weekly unit sales forecasts for active products."""

import math
import operator
from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_divide, total
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.trends import aggregate_by_product_week
from tillbook.storage.scratch import materialize

_LEVEL_WEEKS = 8
_WEEKS_IN_YEAR = 52
_YEARS_BACK = 2

# Additive smoothing for both sides of a seasonal ratio, which shrinks it toward 1 for sparse histories.
_PRIOR_LINES = 30

# A week is a spike if its line count exceeds this multiple of the median of the surrounding weeks.
_SPIKE_FACTOR = 3

# Weeks at or below this fraction of the typical line count are treated as noise, such as mistyped years.
_LOW_VOLUME_FRACTION = 0.1


def forecast_weekly_units(
    sales: DataFrame, first_week: date, weeks: int = 8
) -> DataFrame:
    """Forecast ``weeks`` weeks starting on the Monday ``first_week``, using only earlier sales.

    Covers every product sold in the last eight weeks. The expected line count is the product's recent
    weekly rate, times a ledger-wide seasonal factor from the same weeks of the last two years, times a
    product-specific seasonal adjustment. Line counts are modeled because a few bulk orders dominate units.
    The forecast targets the median, which minimizes absolute error and is 0 for slow-moving products.

    The output includes ``actual_units`` and ``last_year_units`` for backtesting on holdout weeks.
    """
    if first_week.weekday() != 0 or not 0 < weeks <= _WEEKS_IN_YEAR:
        raise ValueError(
            f"A forecast starts on a Monday and covers 1 to {_WEEKS_IN_YEAR} weeks"
        )
    products = _with_past_seasons(
        materialize(_build_product_histories(sales, first_week, weeks)), weeks
    )

    lead_in_total, *season_totals = products.agg(
        total("lead_in"), *(total(F.col("season")[week]) for week in range(weeks))
    ).first()
    seasonal_factors = [
        (line_count + _PRIOR_LINES) / (lead_in_total / _LEVEL_WEEKS + _PRIOR_LINES)
        for line_count in season_totals
    ]
    deseasonalized_lines = (
        _array_sum(F.col("season")) * _LEVEL_WEEKS / sum(seasonal_factors)
    )
    product_factor = (deseasonalized_lines + _PRIOR_LINES) / (
        F.col("lead_in") + _PRIOR_LINES
    )

    week = F.col("week")
    expected_lines = F.col("rate") * F.lit(seasonal_factors)[week]
    return (
        products.filter("on_sale")
        .withColumn(
            "rate",
            _array_sum(_capped_weekly_line_counts(-_LEVEL_WEEKS, _LEVEL_WEEKS))
            / _LEVEL_WEEKS
            * product_factor,
        )
        .withColumn("week", F.explode(F.lit(list(range(weeks)))))
        .select(
            "product",
            F.date_add(F.lit(first_week), 7 * week).alias("week_start"),
            _measure_for_week("units", week).alias("actual_units"),
            _measure_for_week("units", week - _WEEKS_IN_YEAR).alias("last_year_units"),
            (_approx_poisson_median(expected_lines) * F.col("units_per_line")).alias(
                "forecast_units"
            ),
        )
    )


def _build_product_histories(
    sales: DataFrame, first_week: date, weeks: int
) -> DataFrame:
    """Return one row per product, with a ``history`` map from relevant week offsets (from ``first_week``) to sales."""
    week = (F.datediff("week_start", F.lit(first_week)) / 7).cast("int")
    in_window = week.between(-_YEARS_BACK * _WEEKS_IN_YEAR - _LEVEL_WEEKS, weeks - 1)
    entries = F.collect_list(
        F.when(in_window, F.struct(week, F.struct("line_count", "units")))
    )
    past_units, past_lines = (
        total(F.when(week < 0, F.col(measure))) for measure in ("units", "line_count")
    )
    return (
        aggregate_by_product_week(filter_not_null(sales, "product"))
        .groupBy("product")
        .agg(
            F.map_from_entries(entries).alias("history"),
            F.bool_or(week.between(-_LEVEL_WEEKS, -1)).alias("on_sale"),
            safe_divide(past_units, past_lines).alias("units_per_line"),
        )
    )


def _with_past_seasons(histories: DataFrame, weeks: int) -> DataFrame:
    """Add prior-year line counts for the forecast weeks (``season``) and the weeks preceding them (``lead_in``).

    A year is included only if the ledger covers those weeks. Spikes are capped unless they recur every year.
    """
    # Collects only one row per week of history.
    volumes = dict(
        histories.select(F.explode("history"))
        .groupBy("key")
        .agg(F.sum("value.line_count"))
        .collect()
    )
    starts = [-year * _WEEKS_IN_YEAR for year in range(1, _YEARS_BACK + 1)]
    starts = [start for start in starts if _has_season_coverage(volumes, start, weeks)]

    season = F.array_repeat(F.lit(0), weeks)
    lead_in = F.lit(0)
    counts_by_year = [_weekly_line_counts(start, weeks) for start in starts]
    for start in starts:
        min_across_years = reduce(partial(_zip_weeks, F.least), counts_by_year)
        season = _zip_weeks(
            operator.add,
            season,
            _zip_weeks(
                F.greatest, _capped_weekly_line_counts(start, weeks), min_across_years
            ),
        )
        lead_in += _array_sum(
            _capped_weekly_line_counts(start - _LEVEL_WEEKS, _LEVEL_WEEKS)
        )
    return histories.withColumns({"season": season, "lead_in": lead_in})


def _has_season_coverage(volumes: dict[int, int], start: int, weeks: int) -> bool:
    """Return whether the ledger covers a past season and its lead-in, allowing one low-volume lead-in week."""
    lead_in_volumes = [
        volumes.get(week, 0) for week in range(start - _LEVEL_WEEKS, start)
    ]
    season_median = median(volumes.get(week, 0) for week in range(start, start + weeks))
    recent_median = median(volumes.get(week, 0) for week in range(-_LEVEL_WEEKS, 0))
    return min(sorted(lead_in_volumes)[1], season_median) > _LOW_VOLUME_FRACTION * max(
        median(lead_in_volumes), season_median, recent_median
    )


def _measure_for_week(measure: str, week: Column) -> Column:
    return F.coalesce(F.try_element_at("history", week)[measure], F.lit(0))


def _weekly_line_counts(start: int, weeks: int) -> Column:
    return F.transform(
        F.sequence(F.lit(start), F.lit(start + weeks - 1)),
        lambda week: _measure_for_week("line_count", week),
    )


def _capped_weekly_line_counts(start: int, weeks: int) -> Column:
    """Return `_weekly_line_counts` with spikes capped."""
    line_counts = _weekly_line_counts(start, weeks)
    cap = _SPIKE_FACTOR * (F.sort_array(line_counts)[weeks // 2] + 1)
    return _zip_weeks(F.least, line_counts, F.array_repeat(cap, weeks))


def _zip_weeks(
    combine: Callable[[Column, Column], Column], first: Column, second: Column
) -> Column:
    return F.zip_with(first, second, lambda left, right: combine(left, right))


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def _approx_poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median as ``mean - 0.5``, or 0 below ln 2, where most weeks have no lines."""
    return F.when(mean >= math.log(2), mean - 0.5).otherwise(0.0)
