"""Incrementally maintain the best sellers for each sliding four-week window."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.cleaning import clean_sales
from tillbook.operators.trends import aggregate_by_product_week
from tillbook.storage.scratch import materialize
from tillbook.storage.store import Table, Transaction
from tillbook.streaming.job import StoreJob

# Offsets in days from the start of a window to each of its Mondays.
_WEEK_OFFSETS = (0, 7, 14, 21)
_DAYS_PER_PARTITION = 91

WEEKLY_UNITS = Table(
    "weekly_units",
    "product string, week_start date, units bigint",
    partition=f"floor(unix_date(week_start) / {_DAYS_PER_PARTITION})",
)
RANKINGS = Table(
    "rankings", "window_start date, rank bigint, product string, units bigint"
)


class SlidingBestSellers(StoreJob):
    """Rank products in windows starting every Monday. Raw lines may arrive out of order or arbitrarily late.

    Windows are never finalized, so units per product and week are stored in a table instead of Spark's
    state store. Each batch re-ranks only the affected windows, using the weeks that they cover.
    """

    def __init__(self, spark: SparkSession, root: str, top_n: int = 10):
        super().__init__(spark, root)
        self._places = top_n

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        lines = clean_sales(batch.filter(F.col("product").isNotNull()))
        delta = materialize(
            aggregate_by_product_week(lines).select("product", "week_start", "units")
        )
        week_starts = {
            row[0]
            for row in delta.select(F.unix_date("week_start")).distinct().collect()
        }
        if not week_starts:
            return
        windows = {
            week_start - offset
            for week_start in week_starts
            for offset in _WEEK_OFFSETS
        }
        write_partitions = {
            week_start // _DAYS_PER_PARTITION for week_start in week_starts
        }
        read_partitions = {
            (start + offset) // _DAYS_PER_PARTITION
            for start in windows
            for offset in _WEEK_OFFSETS
        }

        updated = _sum_units_by_period(
            "week_start",
            delta.unionByName(self.store.read(WEEKLY_UNITS, write_partitions)),
        )
        txn.replace(WEEKLY_UNITS, updated, write_partitions)

        is_affected = F.expr(
            f"unix_date(window_start) IN ({', '.join(map(str, windows))})"
        )
        window_start = F.explode(
            F.array(*(F.date_sub("week_start", offset) for offset in _WEEK_OFFSETS))
        )
        windowed = delta.unionByName(
            self.store.read(WEEKLY_UNITS, read_partitions)
        ).withColumn("window_start", window_start)
        rank = F.row_number().over(
            Window.partitionBy("window_start").orderBy(F.desc("units"), "product")
        )
        ranked = _sum_units_by_period(
            "window_start", windowed.filter(is_affected)
        ).withColumn("rank", rank)
        top_products = ranked.filter(F.col("rank") <= self._places)
        txn.replace(
            RANKINGS, top_products.unionByName(self.rankings().filter(~is_affected))
        )

    def rankings(self) -> DataFrame:
        """Return each window's top products by units, breaking ties by ascending product name."""
        return self.store.read(RANKINGS)


def _sum_units_by_period(period_col: str, sales: DataFrame) -> DataFrame:
    return sales.groupBy(period_col, "product").agg(F.sum("units").alias("units"))
