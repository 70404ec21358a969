"""Incrementally load CSV deliveries into a ledger. A redelivered file replaces its previous lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.cleaning import clean_sales
from tillbook.operators.joins import lookup_join
from tillbook.operators.totals import aggregate_totals
from tillbook.schema import CLEAN_LINE_SCHEMA, DELIVERY_SCHEMA, REJECT_SCHEMA
from tillbook.sources.csv_ledger import (
    accepted_lines,
    current_deliveries,
    delivery_outcomes,
    parse_deliveries,
    rejects,
)
from tillbook.storage.scratch import materialize, materialize_to_parquet
from tillbook.storage.store import FEW_PARTITIONS, Store, Table

# Loads fill chunk partitions sequentially. A redelivery rewrites only the partition with the superseded lines.
LINES = Table(
    "lines",
    f"{DELIVERY_SCHEMA}, line_no bigint, {CLEAN_LINE_SCHEMA}, chunk bigint",
    partition="chunk",
)
DELIVERIES = Table("deliveries", f"{DELIVERY_SCHEMA}, reason string, chunk bigint")
QUARANTINE = Table("quarantine", REJECT_SCHEMA)


class DeliveredLedger:
    """The cleaned lines of each file's current delivery, stored under ``root``.

    The lines, delivery log and quarantine tables are committed in one transaction. Loads are
    idempotent, and deliveries may arrive out of order.
    """

    def __init__(
        self, spark: SparkSession, root: str, lines_per_chunk: int = 20_000_000
    ):
        self.store = Store(spark, root)
        self._lines_per_chunk = lines_per_chunk

    def load(self, deliveries: DataFrame) -> None:
        """Parse and load ``deliveries`` (rows with a ``csv_text`` column), skipping those already logged."""
        new_deliveries = deliveries.join(self._logged_ids(), "delivery_id", "left_anti")
        # Computing the range reads only the IDs. Filtering on it lets the scan skip previously loaded CSV text.
        min_id, max_id = new_deliveries.agg(
            F.min("delivery_id"), F.max("delivery_id")
        ).first()
        if min_id is not None:
            self._load_new(
                parse_deliveries(
                    new_deliveries.filter(F.col("delivery_id").between(min_id, max_id))
                )
            )

    def load_records(self, records: DataFrame) -> None:
        """Load parsed records (e.g. from a directory), skipping deliveries that are already logged."""
        self._load_new(
            lookup_join(records, self._logged_ids(), ["delivery_id"], "left_anti")
        )

    def lines(self) -> DataFrame:
        return self.store.read(LINES).drop("chunk")

    def quarantine(self) -> DataFrame:
        return self.store.read(QUARANTINE)

    def file_totals(self) -> DataFrame:
        """Return the line count, units and sales of each file's current delivery, or zeros if it is empty."""
        metric_cols = ("line_count", "units", "sales")
        files = current_deliveries(self.store.read(DELIVERIES))
        return files.join(
            aggregate_totals(self.lines(), "delivery_id"), "delivery_id", "left"
        ).select(
            "shop_id",
            "file_name",
            "delivery_id",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in metric_cols),
        )

    def _logged_ids(self) -> DataFrame:
        return self.store.read(DELIVERIES).select("delivery_id")

    def _load_new(self, new_records: DataFrame) -> None:
        records = materialize_to_parquet(new_records)
        count_before = self.store.notes.get("records", 0)
        count_after = count_before + records.count()
        if count_after == count_before:
            return
        first_chunk = count_before // self._lines_per_chunk
        num_chunks = (count_after - 1) // self._lines_per_chunk - first_chunk + 1
        chunk = first_chunk + F.pmod(F.xxhash64("delivery_id"), F.lit(num_chunks))

        delivery_log = self.store.read(DELIVERIES)
        new_deliveries = delivery_outcomes(records).withColumn("chunk", chunk)
        current_ids = materialize(
            current_deliveries(delivery_log.unionByName(new_deliveries)).select(
                "delivery_id"
            )
        )
        stale_partitions = LINES.partitions_of(
            current_deliveries(delivery_log).join(
                current_ids, "delivery_id", "left_anti"
            )
        )
        new_lines = clean_sales(accepted_lines(records)).withColumn("chunk", chunk)
        candidates = self.store.read(LINES, stale_partitions).unionByName(new_lines)
        lines = lookup_join(candidates, current_ids, ["delivery_id"], "left_semi")

        with self.store.transaction() as txn:
            txn.replace(
                LINES,
                lines,
                stale_partitions,
                shuffle=num_chunks + len(stale_partitions) > FEW_PARTITIONS,
            )
            txn.append(DELIVERIES, new_deliveries)
            txn.append(QUARANTINE, rejects(records))
            txn.notes["records"] = count_after
