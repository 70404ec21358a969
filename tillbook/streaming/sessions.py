"""Sessionize incoming lines by invoice, closing each session after an inactivity gap."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.functions.numbers import total
from tillbook.operators.cleaning import add_line_total, fix_negatives
from tillbook.sources.tables import TABLE_SCHEMAS
from tillbook.storage.scratch import materialize
from tillbook.storage.store import Table, Transaction
from tillbook.streaming.job import StoreJob, advance_clock, read_clock

FINISHED_SESSIONS = Table(
    "finished_sessions",
    "invoice_id string, first_received timestamp_ntz, last_received timestamp_ntz, "
    "line_count bigint, sales decimal(38,2)",
)
OPEN_SESSIONS = Table("open_sessions", FINISHED_SESSIONS.schema)
LATE_LINES = Table("late_lines", TABLE_SCHEMAS["invoice_lines"])


class InvoiceSessions(StoreJob):
    """Build invoice sessions. Expects raw lines ordered by ``received_at``, within a tolerance of ``lateness``.

    Lines of one invoice form a session as long as consecutive lines are at most ``gap`` apart. A session
    is appended to the output table once no on-time line can extend it.

    A line is late if an earlier batch contained one received more than ``lateness`` after it. Its session
    may be finished, so it is routed to a separate table, whereas a Spark watermark would drop it. Every line
    with an invoice id therefore ends up in exactly one session or in the late lines table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: timedelta = timedelta(minutes=30),
        lateness: timedelta = timedelta(minutes=5),
    ):
        super().__init__(spark, root)
        self._gap = gap
        self._lateness = lateness

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        is_late = _is_before_watermark(
            F.col("received_at") + self._lateness, read_clock(txn)
        )
        lines = batch.filter(F.col("invoice_id").isNotNull()).withColumn(
            "late", is_late
        )
        sessions = materialize(self._joined(self._pieces(lines)))
        stream_time = advance_clock(
            sessions.withColumnRenamed("last_received", "received_at"), txn
        )

        is_finished = _is_before_watermark(
            F.col("last_received") + (self._gap + self._lateness), stream_time
        )
        txn.append(FINISHED_SESSIONS, sessions.filter(~F.col("late") & is_finished))
        txn.replace(OPEN_SESSIONS, sessions.filter(~F.col("late") & ~is_finished))
        if not sessions.filter("late").isEmpty():
            txn.append(LATE_LINES, lines.filter("late"))

    def finished_sessions(self) -> DataFrame:
        return self.store.read(FINISHED_SESSIONS)

    def open_sessions(self) -> DataFrame:
        return self.store.read(OPEN_SESSIONS)

    def sessions(self) -> DataFrame:
        """Return all sessions, both finished and open."""
        return self.finished_sessions().unionByName(self.open_sessions())

    def late_lines(self) -> DataFrame:
        """Return the lines that arrived too late to be sessionized, with all columns unchanged."""
        return self.store.read(LATE_LINES)

    def _pieces(self, lines: DataFrame) -> DataFrame:
        """Pre-aggregate new lines into gap-sized time buckets to reduce skew, then union with the open sessions."""
        period = F.call_function(
            "div",
            F.col("received_at") - timestamp_ntz_literal(datetime.min),
            F.lit(self._gap),
        )
        partial_sessions = (
            add_line_total(fix_negatives(lines))
            .groupBy("invoice_id", "late", period.alias("period"))
            .agg(
                F.min("received_at").alias("first_received"),
                F.max("received_at").alias("last_received"),
                F.count("*").alias("line_count"),
                total("line_total").alias("sales"),
            )
        )
        return partial_sessions.drop("period").unionByName(
            self.open_sessions().withColumn("late", F.lit(False))
        )

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge an invoice's partial sessions that are at most ``gap`` apart. The time span bounds their count."""
        invoice_window = Window.partitionBy("invoice_id", "late").orderBy(
            "first_received"
        )
        prev_end = F.max("last_received").over(
            invoice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_sessions.withColumn(
                "follows_pause", F.col("first_received") > prev_end + self._gap
            )
            .withColumn("session", F.count_if("follows_pause").over(invoice_window))
            .groupBy("invoice_id", "late", "session")
            .agg(
                F.min("first_received").alias("first_received"),
                F.max("last_received").alias("last_received"),
                *(F.sum(name).alias(name) for name in ("line_count", "sales")),
            )
        )


def _is_before_watermark(timestamp: Column, watermark: datetime | None) -> Column:
    return timestamp < timestamp_ntz_literal(watermark or datetime.min)
