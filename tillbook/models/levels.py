"""Log-scale bucketing of amounts for cheap, deterministic robust statistics.

Every positive amount maps to one of about 40,000 buckets, so a histogram has bounded size regardless
of the row count, and its quantiles do not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Adjacent buckets differ by 0.1%.
_BUCKETS_PER_LOG_UNIT = 1000


def to_log_bucket(amount: Column) -> Column:
    """Return the log bucket nearest to an amount, or null if the amount is not positive."""
    return F.rint(F.ln(amount) * _BUCKETS_PER_LOG_UNIT).cast("int")


def from_log_bucket(bucket: Column) -> Column:
    """Convert a log bucket to an amount, or a difference between buckets to a ratio."""
    return F.exp(bucket / _BUCKETS_PER_LOG_UNIT)


def compute_bucket_quantiles(
    histogram: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Compute the total ``weight`` and the named quantiles per key from a histogram of ``level`` and ``weight``."""
    window = Window.partitionBy(*keys)
    cumulative = (
        histogram.groupBy(*keys, "level")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "so_far": F.sum("weight").over(window.orderBy("level")),
                "whole": F.sum("weight").over(window),
            }
        )
    )

    def quantile(probability: float) -> Column:
        return F.min(
            F.when(F.col("so_far") >= probability * F.col("whole"), F.col("level"))
        )

    return cumulative.groupBy(*keys).agg(
        F.sum("weight").alias("weight"),
        *(quantile(probability).alias(name) for name, probability in quantiles.items())
    )
