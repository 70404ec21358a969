"""Queries that build persisted ledgers and summaries and report the impact of corrections."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import LEGACY_DATE_FORMATS, timestamp_ntz_literal
from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.jobs.corrections import CorrectedLedger
from tillbook.jobs.daily_summary import DailySummary
from tillbook.jobs.deliveries import DeliveredLedger
from tillbook.jobs.ledgers import compute_control_totals, store_consolidated_ledger
from tillbook.jobs.month_end import MonthEndClose
from tillbook.operators import corrections
from tillbook.operators.cleaning import clean_sales
from tillbook.operators.dashboard import dashboard_feed
from tillbook.plans import sql_fragments as sql
from tillbook.plans.csv_files import CSV_RELATIONS
from tillbook.plans.dashboards import DASHBOARD_FEED_SQL
from tillbook.sources.binding import bind_sales
from tillbook.sources.csv_ledger import current_lines, parse_deliveries
from tillbook.sources.tables import read_ledger, read_table
from tillbook.storage.scratch import new_scratch_path, materialize_to_parquet
from tillbook.storage.store import Store

PUBLISHED_AT = datetime(2022, 7, 4)


def _compute_backfill_cutoffs(
    df: DataFrame, time_column: str, num_runs: int = 2
) -> list[datetime]:
    """Split the range of ``time_column`` into equal intervals, one per run, and return their exclusive upper bounds."""
    min_ts, max_ts = df.agg(F.min(time_column), F.max(time_column)).first()
    if min_ts is None:
        return []
    return [
        min_ts + (max_ts - min_ts + timedelta(microseconds=1)) * run // num_runs
        for run in range(1, num_runs + 1)
    ]


def load_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally backfill the persisted CSV ledger and return its totals per file."""
    deliveries_df = read_table(spark, data_dir, "ledger_files")
    ledger = DeliveredLedger(spark, new_scratch_path(spark, "deliveries"))
    for cutoff in _compute_backfill_cutoffs(deliveries_df, "delivered_at"):
        ledger.load(
            deliveries_df.filter(F.col("delivered_at") < timestamp_ntz_literal(cutoff))
        )
    return cast_decimals_to_double(ledger.file_totals())


LOAD_CSV_DELIVERIES_SQL = f"""
WITH {CSV_RELATIONS}
SELECT current_files.*, count(line_no) AS line_count, coalesce(sum(abs(units)), 0)::BIGINT AS units,
       coalesce(sum(abs(unit_price * units)), 0)::DOUBLE AS sales
FROM current_files LEFT JOIN accepted USING (delivery_id) GROUP BY ALL"""


def merge_line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger, incrementally merge corrections into it, and return the corrected lines."""
    changes_df = read_table(spark, data_dir, "line_corrections")
    ledger = CorrectedLedger(Store(spark, new_scratch_path(spark, "corrections")))
    ledger.start_from(read_ledger(spark, data_dir))
    for cutoff in _compute_backfill_cutoffs(changes_df, "changed_at"):
        is_before_cutoff = F.col("changed_at") < timestamp_ntz_literal(cutoff)
        ledger.merge(changes_df.filter(is_before_cutoff))
        changes_df = changes_df.filter(~is_before_cutoff)
    return cast_decimals_to_double(ledger.lines())


def _build_merged_ledger_sql(cutoff: str = "infinity") -> str:
    columns = "line_id, invoice_id, product, invoice_date, unit_price, unit_cost, units, shop_id"
    return f"""
        WITH winners AS (
            SELECT * FROM line_corrections
            WHERE change_kind IN ('upsert', 'delete') AND changed_at < TIMESTAMP '{cutoff}'
            QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, correction_id DESC) = 1)
        SELECT {columns}, correction_id FROM winners WHERE change_kind = 'upsert'
        UNION ALL
        SELECT {columns}, NULL FROM invoice_lines ANTI JOIN winners USING (line_id)
        WHERE received_at < TIMESTAMP '{cutoff}'"""


CORRECTED_LEDGER_SELECT = _build_merged_ledger_sql()

MERGE_LINE_CORRECTIONS_SQL = f"""
SELECT * REPLACE (unit_price::DOUBLE AS unit_price, unit_cost::DOUBLE AS unit_cost) FROM ({CORRECTED_LEDGER_SELECT})"""


def _backfill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger_df = read_ledger(spark, data_dir)
    summary = DailySummary(spark, new_scratch_path(spark, "summary"))
    for cutoff in _compute_backfill_cutoffs(ledger_df, "received_at"):
        summary.refresh(ledger_df, until=cutoff)
    return summary.totals()


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally backfill the daily product summary and return its contents."""
    return cast_decimals_to_double(
        _backfill_summary(spark, data_dir).drop("cost_of_sales", "first_line_id")
    )


REFRESH_DAILY_SUMMARY_SQL = f"""
WITH {sql.LINES_CTE}
SELECT product, sale_day, count(*) AS line_count, count(unit_price) AS price_count, count(unit_cost) AS cost_count,
       coalesce(sum(unit_price), 0)::DOUBLE AS price_sum, coalesce(sum(unit_cost), 0)::DOUBLE AS cost_sum,
       {sql.UNITS} AS units, {sql.SALES}::DOUBLE AS sales, {sql.PROFIT}::DOUBLE AS profit
FROM lines GROUP BY product, sale_day"""


def dashboard_from_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard feed from the persisted daily product summary instead of the ledger."""
    return dashboard_feed(_backfill_summary(spark, data_dir))


DASHBOARD_FROM_DAILY_SUMMARY_SQL = DASHBOARD_FEED_SQL


def restate_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the weekly shop totals published on 4 July 2022 that late-arriving lines or corrections have changed."""
    changes_df = read_table(spark, data_dir, "line_corrections")
    return cast_decimals_to_double(
        corrections.restate_weekly_sales(
            read_ledger(spark, data_dir), changes_df, PUBLISHED_AT
        )
    )


RESTATE_WEEKLY_SALES_SQL = f"""
WITH versions AS (
    SELECT true AS published, * FROM ({_build_merged_ledger_sql(str(PUBLISHED_AT))})
    UNION ALL SELECT false, * FROM ({CORRECTED_LEDGER_SELECT})),
weeks AS (
    SELECT shop_id, week_start,
           count(*) FILTER (published) AS published_lines, count(*) FILTER (NOT published) AS current_lines,
           coalesce(sum(line_total) FILTER (published), 0) AS was,
           coalesce(sum(line_total) FILTER (NOT published), 0) AS now
    FROM {sql.cleaned_lines_subquery("versions")} WHERE invoice_date < TIMESTAMP '{PUBLISHED_AT}' GROUP BY shop_id, week_start)
SELECT shop_id, week_start, published_lines, current_lines,
       was::DOUBLE AS published_sales, now::DOUBLE AS current_sales, (now - was)::DOUBLE AS difference
FROM weeks WHERE published_lines <> current_lines OR was <> now"""


def consolidate_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main, CSV and legacy ledgers as one cleaned ledger and return its control totals."""
    records_df = materialize_to_parquet(
        parse_deliveries(read_table(spark, data_dir, "ledger_files"))
    )
    legacy_df = bind_sales(read_table(spark, data_dir, "legacy_ledger"))
    ledgers = {
        "main": clean_sales(read_ledger(spark, data_dir)),
        "csv": clean_sales(current_lines(records_df)),
        "legacy": clean_sales(legacy_df, date_formats=LEGACY_DATE_FORMATS),
    }
    return cast_decimals_to_double(
        compute_control_totals(
            store_consolidated_ledger(ledgers, new_scratch_path(spark, "consolidated"))
        )
    )


CONSOLIDATE_LEDGERS_SQL = f"""
WITH {CSV_RELATIONS}, legacy AS (
    SELECT producto AS product, fecha_factura AS invoice_date, {sql.round_to_cents("precio_venta")} AS unit_price,
           {sql.round_to_cents("precio_coste")} AS unit_cost, unidades_vendidas::BIGINT AS units
    FROM legacy_ledger)
SELECT origin, month_start, count(*) AS line_count, count(DISTINCT product) AS product_count,
       {sql.UNITS} AS units, {sql.SALES}::DOUBLE AS sales, {sql.PROFIT}::DOUBLE AS profit
FROM (SELECT 'main' AS origin, * FROM {sql.cleaned_lines_subquery("invoice_lines")}
      UNION ALL BY NAME SELECT 'csv' AS origin, * FROM {sql.cleaned_lines_subquery("current_lines")}
      UNION ALL BY NAME SELECT 'legacy' AS origin, * FROM {sql.cleaned_lines_subquery("legacy", LEGACY_DATE_FORMATS)})
GROUP BY origin, month_start"""


def close_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the month-end close and reconcile net sales with reported sales per shop and month."""
    job = MonthEndClose(spark, new_scratch_path(spark, "month-end"))
    job.close(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "line_corrections")
    )
    return cast_decimals_to_double(job.reconciliation())


CLOSE_MONTHLY_SALES_SQL = f"""
WITH corrected AS ({CORRECTED_LEDGER_SELECT}), {sql.LINES_CTE}, judged AS (
    SELECT shop_id, month_start, line_total, 'reported' AS kind FROM lines
    UNION ALL
    SELECT shop_id, month_start, line_total,
           CASE WHEN invoice_id IS NOT NULL AND line_id > min(line_id) OVER copies THEN 'copy'
                WHEN raw_price < 0 AND raw_units < 0 THEN 'refund' ELSE 'sale' END
    FROM {sql.cleaned_lines_subquery("corrected")}
    WINDOW copies AS (PARTITION BY invoice_id, product, invoice_date, raw_price, unit_cost, raw_units))
SELECT shop_id, month_start, coalesce(sum(line_total) FILTER (kind = 'reported'), 0)::DOUBLE AS reported_sales,
       coalesce(sum(if(kind = 'reported', -line_total, line_total)), 0)::DOUBLE AS correction_effect,
       coalesce(sum(line_total) FILTER (kind = 'copy'), 0)::DOUBLE AS copy_sales,
       coalesce(sum(line_total) FILTER (kind = 'refund'), 0)::DOUBLE AS refund_value,
       count(*) FILTER (kind IN ('sale', 'refund')) AS closed_lines,
       coalesce(sum(CASE kind WHEN 'sale' THEN line_total WHEN 'refund' THEN -line_total END), 0)::DOUBLE
           AS closed_sales
FROM judged GROUP BY shop_id, month_start"""
