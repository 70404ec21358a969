"""Impute missing unit costs so that profit is not overstated."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_divide
from tillbook.models.levels import (
    from_log_bucket,
    compute_bucket_quantiles,
    to_log_bucket,
)
from tillbook.operators.cleaning import fix_negatives, normalize_product
from tillbook.operators.joins import lookup_join
from tillbook.operators.totals import normalize_product_names
from tillbook.storage.scratch import materialize

# Exponential decay: a line's weight halves every quarter, for up to two years.
_HALF_LIFE_DAYS = 91
_MAX_HALF_LIVES = 8


def estimate_missing_costs(ledger: DataFrame, train_cutoff: date) -> DataFrame:
    """Estimate the unit cost of each priced raw line outside the training set.

    The model trains on positive costs received before ``train_cutoff``. A product's estimate is its
    recency-weighted median cost, which tracks price increases and is robust to placeholders and
    typos. Unknown products fall back to the line's price times the median cost-to-price ratio.
    ``split`` is ``missing`` for lines without a valid cost, and ``test`` for later lines whose
    actual cost can be used to evaluate the estimates.
    """
    lines = fix_negatives(ledger).filter(F.col("unit_price") > 0)
    cost = F.col("unit_cost")
    has_valid_cost = cost.isNotNull() & (cost > 0)
    is_training = has_valid_cost & (
        F.col("received_at") < F.lit(train_cutoff).cast("timestamp_ntz")
    )

    half_lives = F.floor(
        F.datediff(F.lit(train_cutoff), F.col("received_at").cast("date"))
        / _HALF_LIFE_DAYS
    )
    weight = F.sum(
        F.pow(2, F.greatest(_MAX_HALF_LIVES - half_lives, F.lit(0))).cast("long")
    ).alias("weight")
    training = lines.filter(is_training)

    cost_histogram = (
        training.filter(F.col("product").isNotNull())
        .groupBy("product", to_log_bucket(cost).alias("level"))
        .agg(weight)
    )
    median_costs = compute_bucket_quantiles(
        normalize_product_names(cost_histogram), ["product"], usual_cost=0.5
    ).select("product", "usual_cost")
    ratio_histogram = training.groupBy(
        to_log_bucket(safe_divide(cost, "unit_price")).alias("level")
    ).agg(weight)
    median_cost_ratio = (
        compute_bucket_quantiles(ratio_histogram, [], share=0.5)
        .select(from_log_bucket(F.col("share")))
        .scalar()
    )

    lines_to_score = normalize_product(
        lines.filter(~is_training).select(
            "line_id", "product", "unit_price", "unit_cost"
        )
    )
    split = F.when(has_valid_cost, "test").otherwise("missing")
    estimate = F.coalesce(
        F.round(from_log_bucket(F.col("usual_cost")), 2),
        F.col("unit_price") * median_cost_ratio,
    )
    return lookup_join(
        lines_to_score, materialize(median_costs), ["product"], "left"
    ).select(
        "line_id", split.alias("split"), "unit_cost", estimate.alias("estimated_cost")
    )
