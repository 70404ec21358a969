"""Change detection between successive deliveries of a shop's CSV ledger file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_preceding_aggregate
from tillbook.schema import LEDGER_COLUMNS
from tillbook.sources.csv_ledger import accepted_lines, delivery_outcomes
from tillbook.storage.scratch import materialize

_FILE_KEY = ("shop_id", "file_name")


def filter_redelivered_files(deliveries: DataFrame) -> DataFrame:
    """Keep the deliveries of files delivered more than once. Only these need parsing to detect changes."""
    redelivered_files = (
        deliveries.groupBy(*_FILE_KEY).count().filter("count > 1").drop("count")
    )
    return lookup_join(
        deliveries, materialize(redelivered_files), _FILE_KEY, "left_semi"
    )


def redelivery_changes(records: DataFrame) -> DataFrame:
    """Return the lines of materialized ``records`` whose count changed since the file's previous delivery.

    Lines are compared on their six raw values, so an edited line appears as one removal and one addition.
    Fully rejected deliveries are skipped. Each line is counted for both its own delivery and the next one,
    which avoids a row-level join between deliveries.
    """
    order_by = ("delivered_at", "delivery_id")
    accepted_deliveries = delivery_outcomes(records).filter(F.col("reason").isNull())
    delivery_pairs = (
        with_preceding_aggregate(
            accepted_deliveries,
            _FILE_KEY,
            order_by,
            F.max,
            F.struct(*order_by),
            "previous",
        )
        .select(
            F.col("delivery_id").alias("later_id"),
            F.col("previous.delivery_id").alias("previous_id"),
        )
        .dropna()
        .withColumn("delivery_id", F.explode(F.array("previous_id", "later_id")))
    )
    is_later = F.col("delivery_id") == F.col("later_id")
    return (
        lookup_join(
            accepted_lines(records), materialize(delivery_pairs), ["delivery_id"]
        )
        .groupBy("later_id", "previous_id", *LEDGER_COLUMNS)
        .agg(
            F.count_if(~is_later).alias("count_before"),
            F.count_if(is_later).alias("count_after"),
        )
        .filter(F.col("count_before") != F.col("count_after"))
        .withColumnRenamed("later_id", "delivery_id")
    )
