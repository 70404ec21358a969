"""The nine widgets of the sales dashboard, all computed from one small summary of the ledger."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators import reports
from tillbook.operators.cleaning import clean_numbers_and_dates
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import by_name, with_rank
from tillbook.operators.segments import CLOTHING, Segment, segment_comparison
from tillbook.operators.totals import (
    MEASURES_SCHEMA,
    as_totals,
    normalize_product_names,
    is_totals,
    aggregate_totals,
)
from tillbook.schema import sql_name
from tillbook.storage.scratch import materialize

SUMMARY_KEYS = ("grain", "product", "sale_day")
SUMMARY_SCHEMA = f"grain string, product string, sale_day date, {MEASURES_SCHEMA}"
FEED_SCHEMA = "widget string, page bigint, position bigint, chart string, label string, series string, value double"

REPORT_SCHEMAS = {
    "product_catalog": "product string, first_line_id bigint",
    "units_ranking": "product string, units bigint, rank bigint",
    "margin_by_product": "product string, margin_pct bigint",
    "weekly_growth": "week bigint, sales double, growth_pct double",
    "average_sale": "line_count bigint, avg_sale double, avg_sale_rounded double",
    "sales_by_weekday": "weekday string, line_count bigint, rank bigint",
    "profit_by_product": "product string, profit double, rank bigint",
    "net_sales_by_product": "product string, net_sales double",
    "segment_comparison": (
        "segment string, total_cost double, net_sales double, profit double, avg_cost double, avg_price double"
    ),
}


@dataclass(frozen=True)
class Widget:
    """A chart definition: its position, source metric table and export format.

    ``series`` and ``record`` map a plotted series or a JSON key to a column of the ``figures`` table.
    Records are ordered by the SQL expression ``order`` and then by label.
    """

    name: str
    page: int
    position: int
    chart: str
    figures: str
    series: dict[str, str]
    record: dict[str, str]
    order: str = "0"


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


WIDGETS = (
    Widget(
        "W1",
        1,
        1,
        "table",
        "products",
        {},
        _identity_mapping("product"),
        "first_line_id",
    ),
    Widget(
        "W2",
        1,
        2,
        "rose",
        "products",
        _identity_mapping("units"),
        {"name": "product", "value": "units"},
        "-units",
    ),
    Widget(
        "W3",
        1,
        3,
        "zero_centered_bar",
        "products",
        _identity_mapping("margin_pct"),
        {"name": "product"} | _identity_mapping("margin_pct"),
    ),
    Widget(
        "W4",
        1,
        4,
        "line",
        "weeks",
        _identity_mapping("growth_pct"),
        _identity_mapping("week", "sales", "growth_pct"),
        "week",
    ),
    Widget(
        "W5",
        2,
        0,
        "indicator",
        "average",
        {"avg_sale": "avg_sale_rounded"},
        {"value": "avg_sale_rounded"},
    ),
    Widget(
        "W6",
        2,
        1,
        "bar",
        "weekdays",
        _identity_mapping("line_count"),
        _identity_mapping("weekday", "line_count"),
        "-line_count",
    ),
    Widget(
        "W7",
        2,
        2,
        "rose",
        "products",
        _identity_mapping("profit"),
        {"name": "product", "value": "profit"},
        "-profit",
    ),
    Widget(
        "W8",
        2,
        3,
        "table",
        "products",
        _identity_mapping("net_sales"),
        _identity_mapping("product", "net_sales"),
    ),
    Widget(
        "W9",
        2,
        4,
        "radar",
        "segments",
        _identity_mapping("total_cost", "net_sales", "profit"),
        {"name": "segment"}
        | _identity_mapping(
            "total_cost", "net_sales", "profit", "avg_cost", "avg_price"
        ),
        "segment_no",
    ),
)


def chart_series(
    report: DataFrame, label: str, series: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a report into chart points (``label``, ``series``, ``value``), keeping nulls.

    The ``by`` columns are passed through unchanged.
    """
    stack_args = (
        arg
        for name in series
        for arg in (F.lit(name), F.col(sql_name(name)).cast("double"))
    )
    stacked = F.stack(F.lit(len(series)), *stack_args).alias("series", "value")
    return report.select(
        *map(sql_name, by),
        F.col(sql_name(label)).cast("string").alias("label"),
        stacked,
    )


def build_dashboard_summary(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the per-product and per-day totals that back the dashboard.

    ``ledger`` may be raw lines, cleaned lines, or totals per product and day such as the daily summary.
    Each grain scans only its own columns and sums only the measures that its widgets use; the
    others are null. This is much cheaper than a single scan that sums every measure for both grains.
    """
    sales = ledger if is_totals(ledger) else as_totals(clean_numbers_and_dates(ledger))
    products = aggregate_totals(
        normalize_product_names(aggregate_totals(sales, *by, "product")), *by, "product"
    )
    days = aggregate_totals(sales, *by, "sale_day").selectExpr(
        *by, "'day' AS grain", "sale_day", "line_count", "sales"
    )
    products = products.withColumns(
        {"grain": F.lit("product"), "cost_of_sales": F.lit(None).cast("decimal(38,2)")}
    )
    return products.unionByName(days, allowMissingColumns=True)


class Dashboard:
    """Reports, chart points and JSON records derived from a materialized `build_dashboard_summary` result."""

    def __init__(self, summary: DataFrame, segments: Sequence[Segment] = CLOTHING):
        self._summary = summary
        self._segments = segments

    @classmethod
    def of(cls, ledger: DataFrame, segments: Sequence[Segment] = CLOTHING) -> Self:
        """Create a dashboard, eagerly materializing its summary so that reports do not rescan the ledger."""
        return cls(materialize(build_dashboard_summary(ledger)), segments)

    def report(self, name: str) -> DataFrame:
        """Return one of the nine widget reports, with the schema defined in `REPORT_SCHEMAS`."""
        if name in reports.PRODUCT_REPORTS:
            metrics = reports.with_product_metrics(
                self._summary.filter("grain = 'product'")
            )
            return cast_decimals_to_double(reports.PRODUCT_REPORTS[name](metrics))
        build_report, grain = {
            "weekly_growth": (reports.weekly_growth, "day"),
            "average_sale": (reports.average_sale, "day"),
            "sales_by_weekday": (reports.sales_by_weekday, "day"),
            "segment_comparison": (
                partial(segment_comparison, segments=self._segments),
                "product",
            ),
        }[name]
        return cast_decimals_to_double(
            build_report(self._summary.filter(F.col("grain") == grain))
        )

    def feed(self) -> DataFrame:
        """Return one row per widget, label and series, with the widget's position and chart type."""
        return _build_feed(_build_metric_tables(self._summary, self._segments))

    def payloads(self) -> DataFrame:
        """Serialize each widget's rows as JSON objects, numbered from 1 in display order.

        All widgets are sorted in one distributed pass. Infinite values become null, as JSON cannot represent them.
        """
        tables = _build_metric_tables(self._summary, self._segments)
        records = reduce(
            DataFrame.union,
            (
                _build_widget_records(widget, tables[widget.figures])
                for widget in WIDGETS
            ),
        )
        ranked = with_rank(records, "widget", "order", by_name("label"))
        start_ranks = ranked.groupBy("widget").agg(F.min("rank").alias("start"))
        record_no = F.col("rank") - F.col("start") + 1
        return ranked.join(F.broadcast(start_ranks), "widget").select(
            "widget", record_no.alias("record_no"), "record"
        )


def dashboard_feed(
    ledger: DataFrame, segments: Sequence[Segment] = CLOTHING
) -> DataFrame:
    """Return the chart points of all nine widgets for a raw or cleaned ledger."""
    return Dashboard.of(ledger, segments).feed()


def build_dashboard_feeds(
    ledger: DataFrame, groups: DataFrame, segments: Sequence[Segment] = CLOTHING
) -> DataFrame:
    """Build a separate feed for each row of ``groups``, such as each ``shop_id``, in a single job.

    Groups with no lines still get average and segment rows. Lines that match no group are excluded.
    """
    by = groups.columns
    summary = materialize(
        build_dashboard_summary(lookup_join(ledger, groups, by, "left_semi"), by)
    )
    with_empty_groups = summary.unionByName(
        groups.withColumn("grain", F.lit("group")), allowMissingColumns=True
    )
    return _build_feed(_build_metric_tables(with_empty_groups, segments, by), by)


def _build_metric_tables(
    summary: DataFrame, segments: Sequence[Segment], by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the widgets' source tables, each with a ``label`` column. None requires a sort."""
    products, days, totals = map(
        summary.where, ("grain = 'product'", "grain = 'day'", "grain != 'day'")
    )
    segment_no = F.array_position(
        F.lit([segment.name for segment in segments]), F.col("segment")
    )
    table_specs = {
        "products": (reports.with_product_metrics(products), "product"),
        "weeks": (reports.weekly_growth(days, by=by), "string(week)"),
        "average": (reports.average_sale(totals, by), "'average sale'"),
        "weekdays": (reports.sales_by_weekday(days, by), "weekday"),
        "segments": (
            segment_comparison(totals, segments, by=by).withColumn(
                "segment_no", segment_no
            ),
            "segment",
        ),
    }
    return {
        name: table.withColumn("label", F.expr(label_sql))
        for name, (table, label_sql) in table_specs.items()
    }


def _build_feed(tables: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the metric tables into chart points for all widgets, reading each table once."""
    points = defaultdict(list)
    for widget in WIDGETS:
        widget_sql = f"'{widget.name}', {widget.page}L, {widget.position}L, '{widget.chart}', label"
        series_exprs = [
            f"'{series}', double({column})" for series, column in widget.series.items()
        ]
        points[widget.figures] += [
            f"{widget_sql}, {series_sql}"
            for series_sql in series_exprs or ["NULL, NULL"]
        ]

    columns = "widget, page, position, chart, label, series, value"
    stack_exprs = {
        name: f"stack({len(rows)}, {', '.join(rows)}) AS ({columns})"
        for name, rows in points.items()
    }
    return reduce(
        DataFrame.union,
        (tables[name].selectExpr(*by, expr) for name, expr in stack_exprs.items()),
    )


def _build_widget_records(widget: Widget, metrics: DataFrame) -> DataFrame:
    dtypes = dict(metrics.dtypes)
    fields = (
        f"'{key}', "
        + (
            f"if(abs({column}) < double('inf'), {column}, NULL)"
            if dtypes[column] == "double"
            else column
        )
        for key, column in widget.record.items()
    )
    return metrics.selectExpr(
        f"'{widget.name}' AS widget",
        f"cast({widget.order} AS decimal(38,2)) AS order",
        "label",
        f"to_json(named_struct({', '.join(fields)}), map('ignoreNullFields', 'false')) AS record",
    )
