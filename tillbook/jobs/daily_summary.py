"""Pre-aggregated totals by product and day, used to refresh any report without scanning the ledger."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.operators.cleaning import clean_sales
from tillbook.operators.totals import MEASURES_SCHEMA, merge_totals, aggregate_totals
from tillbook.storage.scratch import materialize
from tillbook.storage.store import Store, Table

SUMMARY = Table(
    "daily_summary",
    f"product string, sale_day date, {MEASURES_SCHEMA}",
    partition="coalesce(year(sale_day) * 100 + month(sale_day), 0)",
)


class DailySummary:
    """Incremental summary stored under ``root``. Null products and dates form groups, so every line counts once."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)

    @property
    def covered_until(self) -> datetime | None:
        """The high watermark: the summary includes exactly the lines received before this time."""
        watermark = self.store.notes.get("covered_until")
        return datetime.fromisoformat(watermark) if watermark else None

    def refresh(self, ledger: DataFrame, until: datetime) -> None:
        """Update the summary with raw lines received since the last refresh and before ``until``.

        The ledger must be complete up to ``until``. This watermark is committed with the totals, so
        reruns and restarts never double-count lines. Only monthly partitions with new lines are rewritten.
        """
        watermark = self.covered_until
        if watermark is not None and until <= watermark:
            return
        new_lines = ledger.filter(F.col("received_at") < timestamp_ntz_literal(until))
        if watermark is not None:
            new_lines = new_lines.filter(
                F.col("received_at") >= timestamp_ntz_literal(watermark)
            )

        delta = materialize(
            aggregate_totals(clean_sales(new_lines), "product", "sale_day")
        )
        months = SUMMARY.partitions_of(delta)
        with self.store.transaction() as txn:
            txn.replace(
                SUMMARY,
                merge_totals(
                    self.store.read(SUMMARY, months), delta, "product", "sale_day"
                ),
                months,
            )
            txn.notes["covered_until"] = until.isoformat()

    def totals(self) -> DataFrame:
        """Return the stored totals, which reports accept in place of cleaned lines."""
        return self.store.read(SUMMARY)
