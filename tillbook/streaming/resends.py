"""Deduplicate lines resent by a till before they reach downstream reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.operators.joins import split_unique_by_hash
from tillbook.schema import LEDGER_COLUMNS, RAW_LINE_SCHEMA
from tillbook.sources.tables import TABLE_SCHEMAS
from tillbook.storage.scratch import materialize
from tillbook.storage.store import Table, Transaction
from tillbook.streaming.job import StoreJob, advance_clock

_CONTENT = ("shop_id", *LEDGER_COLUMNS)

KEPT = Table("kept_lines", TABLE_SCHEMAS["invoice_lines"])
RECENT = Table(
    "recently_seen", f"shop_id bigint, {RAW_LINE_SCHEMA}, received_at timestamp_ntz"
)


class ResendDeduplicator(StoreJob):
    """Drop resent lines. Expects raw lines ordered by ``received_at``, then ``line_id``.

    A line is a resend if an identical one arrived at most 24 hours before it, even if that was a
    resend itself. Spark's streaming deduplication measures from the first occurrence instead, so this job
    maintains its own state table with the last-seen time of each line that can still have a resend.

    Most lines have no duplicates. They are identified by hash and written without a shuffle.
    Among identical lines on one calendar day, only the first can be kept. Each day is therefore
    pre-aggregated to its first and last occurrence before any shuffle, regardless of the duplicate count.
    """

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        stream_time = advance_clock(batch, txn)
        if stream_time is None:
            return
        lines = batch.unionByName(self.store.read(RECENT), allowMissingColumns=True)
        unique, possible_duplicates = split_unique_by_hash(
            lines.withColumn("digest", F.xxhash64(*_CONTENT)), "digest"
        )
        # Putting the hash first in the sort key lets Spark order most lines without comparing strings.
        daily = (
            possible_duplicates.withColumn("day", F.col("received_at").cast("date"))
            .groupBy("digest", *_CONTENT, "day")
            .agg(
                F.min(F.struct("received_at", "line_id")).alias("first"),
                F.max("received_at").alias("last"),
            )
        )
        prev_last_seen = F.lag("last").over(
            Window.partitionBy("digest", *_CONTENT).orderBy("day")
        )
        daily = materialize(
            daily.select(*_CONTENT, "first.*", "last", prev_last_seen.alias("previous"))
        )
        daily = daily.unionByName(
            unique.withColumn("last", F.col("received_at")), allowMissingColumns=True
        )

        # Rows from the state table have no line_id, so they are not emitted again.
        is_original = F.col("previous").isNull() | (
            F.col("received_at") > F.expr("previous + INTERVAL 24 HOURS")
        )
        txn.append(KEPT, daily.filter(is_original & F.col("line_id").isNotNull()))
        recent = daily.filter(
            F.col("last") >= timestamp_ntz_literal(stream_time - timedelta(hours=24))
        )
        txn.replace(RECENT, recent.withColumn("received_at", F.col("last")))

    def kept_lines(self) -> DataFrame:
        """Return the deduplicated lines with all columns unchanged."""
        return self.store.read(KEPT)
