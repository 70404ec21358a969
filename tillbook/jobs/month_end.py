"""Month-end close: apply corrections, deduplicate lines, subtract refunds and reconcile the totals."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.numbers import total
from tillbook.operators.audit import with_original_id
from tillbook.operators.cleaning import (
    clean_numbers_and_dates,
    normalize_product,
    parse_invoice_date,
)
from tillbook.operators.corrections import apply_corrections
from tillbook.operators.invoices import is_refund
from tillbook.schema import CLEAN_LINE_SCHEMA
from tillbook.session import clone_session
from tillbook.storage.scratch import materialize, materialize_to_parquet
from tillbook.storage.store import PARTITIONED_WRITE_SETTINGS, Store, Table

CLOSED_LEDGER = Table(
    "closed_ledger",
    f"line_id bigint, shop_id bigint, {CLEAN_LINE_SCHEMA}, is_refund boolean",
)
REMOVED_DUPLICATES = Table(
    "removed_copies", f"{CLOSED_LEDGER.schema}, original_id bigint"
)
RECONCILIATION = Table(
    "reconciliation",
    "shop_id bigint, month_start date, reported_sales decimal(38,2), correction_effect decimal(38,2), "
    "copy_sales decimal(38,2), refund_value decimal(38,2), closed_lines bigint, closed_sales decimal(38,2)",
)


class MonthEndClose:
    """The latest month-end close, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)

    def close(self, ledger: DataFrame, corrections: DataFrame) -> None:
        """Overwrite the previous close, then read back the written lines and reconcile them.

        Raises:
            RuntimeError: if any shop and month fails to reconcile. No reconciliation is stored in that case.
        """
        versions = normalize_product(
            parse_invoice_date(
                apply_corrections(ledger, corrections, keep_replaced=True)
            )
        )
        versions = materialize_to_parquet(
            versions,
            reader=clone_session(ledger.sparkSession, PARTITIONED_WRITE_SETTINGS),
        )
        corrected = versions.filter("in_corrected").drop(
            "in_uncorrected", "in_corrected"
        )
        lines = clean_numbers_and_dates(
            with_original_id(corrected).withColumn(
                "is_refund", F.coalesce(is_refund(), F.lit(False))
            )
        )
        is_duplicate = F.col("original_id") != F.col("line_id")
        lines = lines.withColumns(
            {
                "is_copy": is_duplicate,
                "original_id": F.when(is_duplicate, F.col("original_id")),
            }
        )
        with self.store.transaction() as txn:
            txn.replace_split(CLOSED_LEDGER, REMOVED_DUPLICATES, lines, "is_copy")
            txn.drop(RECONCILIATION)

        monthly_totals = materialize(
            reconcile(versions, self.closed_ledger(), self.removed_copies())
        )
        mismatches = monthly_totals.filter(
            "closed_sales != reported_sales + correction_effect - copy_sales - 2 * refund_value"
        )
        if mismatch := mismatches.first():
            raise RuntimeError(
                f"The closed ledger at {self.store.root} does not reconcile: {mismatch.asDict()}"
            )
        with self.store.transaction() as txn:
            txn.append(RECONCILIATION, monthly_totals)

    def closed_ledger(self) -> DataFrame:
        """Return the corrected, cleaned and deduplicated lines with an ``is_refund`` flag."""
        return self.store.read(CLOSED_LEDGER)

    def removed_copies(self) -> DataFrame:
        """Return the removed duplicates, each with the ``original_id`` of the line it duplicates."""
        return self.store.read(REMOVED_DUPLICATES)

    def reconciliation(self) -> DataFrame:
        """Return the stored result of `reconcile`."""
        return self.store.read(RECONCILIATION)


def reconcile(
    versions: DataFrame, closed_lines: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Break down the difference between reported and closed sales for each shop and month.

    ``versions`` holds the lines before and after correction, as flagged by `apply_corrections`.
    Reports count a refund as a sale, so its value is subtracted twice. Null shops and months form their own groups.
    """
    line_total = F.col("line_total")
    refund_flag = F.col("is_refund")
    in_uncorrected = F.col("in_uncorrected")
    in_corrected = F.col("in_corrected")

    def select_metrics(lines: DataFrame, **metrics: Column) -> DataFrame:
        metric_cols = (expr.alias(name) for name, expr in metrics.items())
        return lines.select(
            "shop_id",
            month_start(F.col("invoice_date").cast("date")).alias("month_start"),
            *metric_cols,
        )

    sources = [
        select_metrics(
            clean_numbers_and_dates(versions),
            reported_sales=F.when(in_uncorrected, line_total),
            correction_effect=F.when(~in_uncorrected, line_total).when(
                ~in_corrected, -line_total
            ),
        ),
        select_metrics(duplicates, copy_sales=line_total),
        select_metrics(
            closed_lines,
            refund_value=F.when(refund_flag, line_total),
            closed_lines=F.lit(1),
            closed_sales=F.when(refund_flag, -line_total).otherwise(line_total),
        ),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    return combined.groupBy("shop_id", "month_start").agg(
        *(total(name).alias(name) for name in combined.columns[2:])
    )
