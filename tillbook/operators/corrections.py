"""Back-office corrections to ledger lines: resolving the latest version and restating published sales."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_ntz_literal, week_start
from tillbook.functions.numbers import total
from tillbook.operators.cleaning import clean_numbers_and_dates, add_pushdown_barrier
from tillbook.operators.joins import broadcast_if_small
from tillbook.schema import LEDGER_COLUMNS
from tillbook.storage.scratch import materialize


def has_valid_change_kind() -> Column:
    """Return whether ``change_kind`` is exactly ``upsert`` or ``delete``."""
    return F.coalesce(F.col("change_kind").isin("upsert", "delete"), F.lit(False))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each line's latest version, breaking ties by the highest ``correction_id``.

    An uncorrected version counts as the oldest. Spark keeps one version per line in each task
    before the shuffle, so frequently corrected lines do not cause skew.
    """
    latest_first = Window.partitionBy("line_id").orderBy(
        F.desc("changed_at"), F.desc("correction_id")
    )
    return (
        versions.withColumn("_place", F.row_number().over(latest_first))
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each line."""
    return get_latest_versions(corrections.filter(has_valid_change_kind()))


def apply_corrections(
    ledger: DataFrame, corrections: DataFrame, keep_replaced: bool = False
) -> DataFrame:
    """Apply each line's latest upsert or delete to the raw ledger.

    With ``keep_replaced``, replaced and deleted lines are retained. The ``in_uncorrected`` and
    ``in_corrected`` flags then indicate which versions of the ledger contain each row.
    """
    columns = ["line_id", *LEDGER_COLUMNS, "shop_id"]
    latest_corrections = materialize(get_latest_corrections(corrections))
    corrected_ids = broadcast_if_small(
        latest_corrections.select(F.col("line_id").alias("_named"))
    )
    originals = (
        ledger.select(columns)
        .join(corrected_ids, F.col("line_id") == F.col("_named"), "left")
        .select(
            *columns,
            F.lit(True).alias("in_uncorrected"),
            F.isnull("_named").alias("in_corrected"),
        )
    )
    upserts = latest_corrections.filter(F.col("change_kind") == "upsert").select(
        *columns,
        F.lit(False).alias("in_uncorrected"),
        F.lit(True).alias("in_corrected"),
    )
    versions = originals.union(upserts)
    return (
        versions if keep_replaced else versions.filter("in_corrected").select(columns)
    )


def restate_weekly_sales(
    ledger: DataFrame, corrections: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the weekly shop totals changed by late-arriving lines or corrections since publication at ``cutoff``.

    The ledger is scanned once. Every version of a line, original or corrected, is flagged with whether
    it contributes to the published totals and to the current totals.
    """
    cutoff_ts = timestamp_ntz_literal(cutoff)
    value_columns = ["shop_id", "invoice_date", "unit_price", "unit_cost", "units"]

    def get_latest_changes(candidates: DataFrame, published: bool) -> DataFrame:
        flags = F.lit(published).alias("published"), F.lit(not published).alias(
            "current"
        )
        return get_latest_corrections(candidates).select(
            "line_id", "change_kind", *value_columns, *flags
        )

    known_at_cutoff = corrections.filter(F.col("changed_at") < cutoff_ts)
    changes = materialize(
        get_latest_changes(known_at_cutoff, published=True).union(
            get_latest_changes(corrections, published=False)
        )
    )
    corrected_ids = changes.groupBy("line_id").agg(
        F.bool_or("published").alias("before_cutoff")
    )
    originals = ledger.join(
        broadcast_if_small(corrected_ids), "line_id", "left"
    ).select(
        *value_columns,
        (
            (F.col("received_at") < cutoff_ts)
            & ~F.coalesce("before_cutoff", F.lit(False))
        ).alias("published"),
        F.col("before_cutoff").isNull().alias("current"),
    )
    versions = originals.union(
        changes.filter(F.col("change_kind") == "upsert").select(originals.columns)
    )

    weekly_totals = (
        add_pushdown_barrier(clean_numbers_and_dates(versions), "invoice_date")
        .filter(F.col("invoice_date") < cutoff_ts)
        .groupBy(
            "shop_id",
            week_start(F.col("invoice_date").cast("date")).alias("week_start"),
        )
        .agg(
            F.count_if("published").alias("published_lines"),
            F.count_if("current").alias("current_lines"),
            total(F.when(F.col("published"), F.col("line_total"))).alias(
                "published_sales"
            ),
            total(F.when(F.col("current"), F.col("line_total"))).alias("current_sales"),
        )
        .withColumn("difference", F.col("current_sales") - F.col("published_sales"))
    )
    return weekly_totals.filter(
        (F.col("difference") != 0)
        | (F.col("published_lines") != F.col("current_lines"))
    )
