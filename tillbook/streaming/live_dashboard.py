"""Incrementally update the dashboard feed as invoice lines arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.dashboard import (
    FEED_SCHEMA,
    SUMMARY_KEYS,
    SUMMARY_SCHEMA,
    Dashboard,
    build_dashboard_summary,
)
from tillbook.operators.segments import CLOTHING, Segment
from tillbook.operators.totals import merge_totals
from tillbook.storage.scratch import materialize
from tillbook.storage.store import Table, Transaction
from tillbook.streaming.job import StoreJob

SUMMARY = Table("summary", SUMMARY_SCHEMA)
FEED = Table("feed", FEED_SCHEMA)


class LiveDashboard(StoreJob):
    """Maintain the dashboard feed. Raw lines may arrive out of order or arbitrarily late.

    Each batch is merged into stored totals per product and per day. The feed is derived from
    those totals, so earlier lines are never reprocessed.
    """

    def __init__(
        self, spark: SparkSession, root: str, segments: Sequence[Segment] = CLOTHING
    ):
        super().__init__(spark, root)
        self._segments = segments

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        summary = materialize(
            merge_totals(
                self.store.read(SUMMARY), build_dashboard_summary(batch), *SUMMARY_KEYS
            )
        )
        txn.replace(SUMMARY, summary)
        txn.replace(FEED, Dashboard(summary, self._segments).feed())

    def feed(self) -> DataFrame:
        return self.store.read(FEED)
