"""Raise an alert for each refund that has no matching sale within the lookback window."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.operators.invoices import (
    REFUND_KEY,
    is_refund,
    is_sale,
    find_refund_candidate_sales,
    with_refund_key,
)
from tillbook.operators.joins import lookup_join
from tillbook.storage.key_ranges import compute_key_ranges
from tillbook.storage.scratch import materialize
from tillbook.storage.store import Table, Transaction
from tillbook.streaming.job import StoreJob, advance_clock, observe_clock

_LINE_SCHEMA = (
    "line_id bigint, invoice_id string, product string, received_at timestamp_ntz"
)

ALERTS = Table("alerts", f"{_LINE_SCHEMA}, refund_value decimal(38,2)")
PENDING_REFUNDS = Table("pending_refunds", f"{ALERTS.schema}, price decimal(18,2)")
RECENT_SALES = Table(
    "recent_sales",
    f"{_LINE_SCHEMA}, unit_price decimal(18,2), invoice_hash bigint",
    partition="floor(unix_date(date(received_at)) / 7)",
    key="invoice_hash",
)


class RefundAlerts(StoreJob):
    """Detect unmatched refunds. Expects raw lines ordered by ``received_at``.

    A sale matches a refund with the same invoice, product and price that is received at the same time
    or up to ``horizon_days`` later. Stored sales are partitioned by week of receipt and evicted a week at
    a time. A refund at the stream's latest timestamp stays pending, as its sale may still arrive.

    Stored sales are sorted by invoice hash, so a batch reads only the Parquet pages that may contain
    its refunds' invoices. A stream-stream join would pair every refund with every sale sharing its join
    key. Instead, sales are pre-aggregated to two timestamps per key and period, so each refund needs one lookup.
    """

    def __init__(self, spark: SparkSession, root: str, horizon_days: int = 30):
        super().__init__(spark, root)
        self._horizon = timedelta(days=horizon_days)

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        batch = batch.withColumn("invoice_hash", F.xxhash64("invoice_id"))
        pending = self.store.read(PENDING_REFUNDS)
        observed_batch, observation = observe_clock(batch)
        refund_value = F.col("unit_price") * F.col("units")
        new_refunds = with_refund_key(observed_batch.filter(is_refund())).withColumn(
            "refund_value", refund_value
        )
        refunds = materialize(new_refunds.select(pending.columns).union(pending))
        stream_time = advance_clock(observation, txn)
        if stream_time is None:
            return

        ranges = (
            compute_key_ranges(refunds.select(F.xxhash64("invoice_id")))
            if self.store.partitions(RECENT_SALES)
            else []
        )
        stored_sales = self.store.read_ranges(RECENT_SALES, ranges)
        new_sales = batch.filter(is_sale() & F.col("invoice_id").isNotNull()).select(
            stored_sales.columns
        )
        unmatched = materialize(
            self._unmatched(
                refunds,
                find_refund_candidate_sales(new_sales.union(stored_sales), refunds),
            )
        )
        is_final = F.col("received_at") < timestamp_ntz_literal(stream_time)
        txn.append(ALERTS, unmatched.filter(is_final))
        txn.replace(PENDING_REFUNDS, unmatched.filter(~is_final))

        retention_cutoff = stream_time - self._horizon
        cutoff_week = (retention_cutoff.date() - date(1970, 1, 1)).days // 7
        txn.drop(
            RECENT_SALES,
            {
                week
                for week in self.store.partitions(RECENT_SALES)
                if week < cutoff_week
            },
        )
        txn.append(
            RECENT_SALES,
            new_sales.filter(
                F.col("received_at") >= timestamp_ntz_literal(retention_cutoff)
            ),
        )

    def finish(self) -> None:
        """Flush pending refunds as alerts. Call once no more lines with the latest timestamp can arrive."""
        with self.store.transaction() as txn:
            txn.append(ALERTS, self.store.read(PENDING_REFUNDS))
            txn.drop(PENDING_REFUNDS)

    def alerts(self) -> DataFrame:
        return self.store.read(ALERTS)

    def _unmatched(self, refunds: DataFrame, sales: DataFrame) -> DataFrame:
        """Return refunds with no matching sale within the horizon.

        Periods are as long as the horizon, so only a period's first sale and the previous period's last sale matter.
        """
        received_at = F.col("received_at")
        period_offset = F.col("ahead")
        period = F.floor(F.unix_date(received_at.cast("date")) / self._horizon.days)
        sale_bounds = (
            sales.withColumn("ahead", F.explode(F.lit([0, 1])))
            .groupBy(*REFUND_KEY, (period + period_offset).alias("period"))
            .agg(
                F.min(F.when(period_offset == 0, received_at)).alias("first"),
                F.max(F.when(period_offset == 1, received_at)).alias("last_before"),
            )
        )
        join_keys = [*REFUND_KEY, "period"]
        joined = lookup_join(
            refunds.withColumn("period", period),
            materialize(sale_bounds),
            join_keys,
            "left",
        )
        horizon = F.make_dt_interval(F.lit(self._horizon.days))
        is_matched = (F.col("first") <= received_at) | (
            F.col("last_before") >= received_at - horizon
        )
        return joined.filter(~F.coalesce(is_matched, F.lit(False)))
