"""Close each shop's sales week after a grace period, and track late-arriving lines separately."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_ntz_literal, week_start
from tillbook.functions.numbers import total
from tillbook.operators.cleaning import clean_numbers_and_dates, normalize_product
from tillbook.schema import CLEAN_LINE_SCHEMA
from tillbook.storage.scratch import materialize
from tillbook.storage.store import Table, Transaction
from tillbook.streaming.job import StoreJob, advance_clock, read_clock

WEEKS = Table(
    "weeks",
    "shop_id bigint, week_start date, "
    "closed_lines bigint, closed_sales decimal(38,2), late_lines bigint, late_sales decimal(38,2)",
)
LATE_LINES = Table(
    "late_lines",
    f"line_id bigint, shop_id bigint, week_start date, {CLEAN_LINE_SCHEMA}, received_at timestamp_ntz",
)


class WeeklyClose(StoreJob):
    """Aggregate weekly sales. Expects raw lines ordered by ``received_at`` and skips those without a valid date.

    A line is late if its week had closed when it was received, or before its batch was processed.
    The second rule only affects out-of-order streams, and keeps closed totals from changing.
    A Spark watermark is unsuitable here because it drops late lines instead of counting them.
    """

    def __init__(self, spark: SparkSession, root: str, grace_days: int = 3):
        super().__init__(spark, root)
        self._days_open = 7 + grace_days

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        effective_time = F.greatest(
            "received_at", timestamp_ntz_literal(read_clock(txn) or datetime.min)
        )
        lines = clean_numbers_and_dates(batch).withColumn(
            "week_start", week_start(F.col("invoice_date").cast("date"))
        )
        is_late = (
            F.datediff(effective_time.cast("date"), "week_start") >= self._days_open
        )
        # Aggregate on-time lines and preserve late ones as full rows in a single pass over the batch.
        groups = materialize(
            lines.groupBy(
                "shop_id",
                "week_start",
                F.when(is_late, F.struct(*lines.columns)).alias("late_line"),
            ).agg(
                F.count("*").alias("lines"),
                total("line_total").alias("sales"),
                F.max("received_at").alias("received_at"),
            )
        )
        advance_clock(groups, txn)

        is_late_group = F.col("late_line").isNotNull()
        metrics = {
            f"{status}_{measure}": F.when(condition, F.col(measure))
            for status, condition in (
                ("closed", ~is_late_group),
                ("late", is_late_group),
            )
            for measure in ("lines", "sales")
        }
        batch_totals = groups.dropna(subset="week_start").withColumns(metrics)
        combined_totals = batch_totals.select(
            "shop_id", "week_start", *metrics
        ).unionByName(self.weeks())
        agg_exprs = (total(name).alias(name) for name in metrics)
        txn.replace(
            WEEKS, combined_totals.groupBy("shop_id", "week_start").agg(*agg_exprs)
        )
        late_lines = groups.filter(is_late_group).select(
            F.inline(F.array_repeat("late_line", F.col("lines").cast("int")))
        )
        txn.append(LATE_LINES, normalize_product(late_lines))

    def weeks(self) -> DataFrame:
        """Return on-time and late line counts and sales per shop and week, including open weeks."""
        return self.store.read(WEEKS)

    def late_lines(self) -> DataFrame:
        return self.store.read(LATE_LINES)
