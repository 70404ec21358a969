"""Incrementally maintain units, sales and profit per product from a stream of ledger corrections."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs.corrections import CorrectedLedger, ledger_stats_aggregates
from tillbook.operators.cleaning import clean_sales
from tillbook.operators.totals import (
    MEASURES_SCHEMA,
    merge_totals,
    as_totals,
    negate_totals,
    spelling_totals,
    aggregate_totals,
)
from tillbook.storage.scratch import materialize
from tillbook.storage.store import Table, Transaction
from tillbook.streaming.job import StoreJob

TOTALS = Table("product_totals", f"product string, {MEASURES_SCHEMA}")


class CorrectedProductTotals(StoreJob):
    """Apply corrections, which may be out of order or duplicated. Call `start_from` first to load the ledger.

    Each batch is merged into the stored ledger. The lines that it replaces are subtracted from the
    totals and the new ones added, in the same commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ledger = CorrectedLedger(self.store)

    def start_from(self, ledger: DataFrame) -> None:
        """Initialize the store with the uncorrected ledger and its totals. No-op if already initialized."""
        if not self.ledger.exists():
            stats = Observation()
            totals = materialize(
                aggregate_totals(
                    spelling_totals(ledger.observe(stats, *ledger_stats_aggregates())),
                    "product",
                )
            )
            with self.store.transaction() as txn:
                # Spark optimizes away a plan that turns out to be empty, including its observation.
                self.ledger.stage_start(
                    txn, ledger, None if totals.isEmpty() else stats.get
                )
                txn.replace(TOTALS, totals)

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        changes = self.ledger.stage_merge(txn, batch)
        delta = as_totals(clean_sales(changes.added)).unionByName(
            negate_totals(clean_sales(changes.removed))
        )
        totals = merge_totals(self.store.read(TOTALS), delta, "product")
        txn.replace(TOTALS, totals.filter(F.col("line_count") > 0))

    def totals(self) -> DataFrame:
        """Return the totals for each product with at least one remaining line."""
        return self.store.read(TOTALS).selectExpr(
            "product", "line_count", "units", "sales AS net_sales", "profit"
        )
