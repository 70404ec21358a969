"""Detect ledger lines with likely data entry errors in the price, cost, quantity or date."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_iso
from tillbook.functions.numbers import safe_divide
from tillbook.models.levels import (
    from_log_bucket,
    compute_bucket_quantiles,
    to_log_bucket,
)
from tillbook.operators.cleaning import normalize_product
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_rank
from tillbook.operators.totals import normalize_product_names
from tillbook.storage.scratch import materialize

# These fields have per-product baselines. The others use a baseline from the whole ledger.
_PRODUCT_FIELDS = ("unit_price", "unit_cost")
_FIELDS = (*_PRODUCT_FIELDS, "units", "invoice_date")

# Invalid regardless of magnitude: a negative value not explained by a refund, or an unparseable date.
_MALFORMED_PREDICATES = {
    "unit_price": "unit_price < 0 AND units > 0",
    "unit_cost": "unit_cost < 0",
    "units": "units < 0 AND unit_price > 0",
    "invoice_date": "invoice_date IS NOT NULL AND level_invoice_date IS NULL",
}

# Malformed fields and unexpected zeros score the same as a misplaced decimal point.
_ENTRY_ERROR_FACTOR = 10.0

# Fraction of lines in each tail excluded from a field's normal range.
_TAIL_QUANTILE = 0.01

# Map zero to a bucket below every real amount, so the model can learn where zeros are normal.
_NEAR_ZERO = 0.001

# Measure delays in months, so a wrong year scores about the same as a misplaced decimal point.
_DELAY_UNIT_DAYS = 30


def detect_entry_errors(
    ledger: DataFrame, min_factor: float = 3.0, min_lines: int = 5
) -> DataFrame:
    """Rank raw lines that have a field outside its normal range by a factor of at least ``min_factor``.

    Price and cost are compared with the product's median, if it has at least ``min_lines`` lines.
    Dates are scored on the signed delay between invoicing and receipt. Normal ranges are learned
    from the ledger, so ordinary discounts and delays are not flagged. Neither is a large quantity
    on an invoice whose other quantities are also large.

    Each row reports its most anomalous ``field``, the ``entered`` and ``expected`` values, and the
    ``factor`` by which it falls outside the normal range. ``rank`` 1 is the most anomalous.
    """
    lines = _with_log_levels(
        ledger.select("line_id", "invoice_id", "product", "received_at", *_FIELDS)
    )
    baselines, normal_ranges = _learn(lines, min_lines)

    excess_columns = {
        f"excess_{field}": _levels_outside_range(field, normal_ranges.get(field))
        for field in _FIELDS
    }
    scored = lookup_join(lines, baselines, ["product"], "left").withColumns(
        excess_columns
    )
    is_candidate = (
        F.greatest(*excess_columns) >= to_log_bucket(F.lit(min_factor))
    ) | F.expr(" OR ".join(_MALFORMED_PREDICATES.values()))
    factor_columns = {f"factor_{field}": _outlier_factor(field) for field in _FIELDS}
    candidates = _adjust_for_bulk_orders(
        materialize(scored.filter(is_candidate)).withColumns(factor_columns), ledger
    )

    findings = normalize_product(candidates).withColumn(
        "worst", F.greatest(*map(_finding_struct, _FIELDS))
    )
    report = findings.select(
        "line_id",
        "invoice_id",
        "product",
        "worst.field",
        "worst.entered",
        "worst.expected",
        "worst.factor",
    )
    return with_rank(
        report.filter(F.col("factor") >= min_factor), F.desc("factor"), "line_id"
    )


def _with_log_levels(lines: DataFrame) -> DataFrame:
    """Add a log bucket column for each field. Dates are bucketed by delay, which is negative for future dates."""
    # Returns have no cost and keep the original sale date, however late they arrive.
    is_return = F.col("units") < 0
    delay = F.col("delay")
    bucket_columns = {
        "level_unit_price": to_log_bucket(_magnitude("unit_price")),
        "level_unit_cost": F.when(
            is_return & (F.col("unit_cost") == 0), None
        ).otherwise(to_log_bucket(_magnitude("unit_cost"))),
        "level_units": to_log_bucket(_magnitude("units")),
        "level_invoice_date": (
            F.when(delay < 0, -to_log_bucket(1 - delay))
            .when(is_return & (delay > 0), 0)
            .otherwise(to_log_bucket(1 + delay / _DELAY_UNIT_DAYS))
        ),
    }
    delay_days = F.datediff(
        F.col("received_at").cast("date"), parse_iso(F.col("invoice_date")).cast("date")
    )
    return (
        lines.withColumn("delay", delay_days).withColumns(bucket_columns).drop("delay")
    )


def _magnitude(column_name: str) -> Column:
    return F.when(F.col(column_name) == 0, _NEAR_ZERO).otherwise(
        F.abs(F.col(column_name).cast("double"))
    )


def _learn(lines: DataFrame, min_lines: int) -> tuple[DataFrame, dict[str, Row]]:
    """Return median price and cost buckets keyed by raw product name, and each field's normal range of deviation."""
    is_product_field = F.col("field").isin(*_PRODUCT_FIELDS)
    bucket_counts = (
        lines.unpivot(
            "product",
            [F.col(f"level_{field}").alias(field) for field in _FIELDS],
            "field",
            "level",
        )
        .filter(F.col("level").isNotNull())
        .groupBy(
            F.when(is_product_field, F.col("product")).alias("spelling"),
            "field",
            "level",
        )
        .agg(F.count("*").alias("weight"))
    )
    histogram = materialize(
        normalize_product_names(bucket_counts.withColumn("product", F.col("spelling")))
    )

    medians = compute_bucket_quantiles(
        histogram.filter(F.col("product") != ""), ["product", "field"], usual=0.5
    )
    medians = materialize(medians.filter(F.col("weight") >= min_lines).drop("weight"))
    with_medians = lookup_join(histogram, medians, ["product", "field"], "left")

    baselines = with_medians.groupBy(F.col("spelling").alias("product")).agg(
        *(
            F.max(F.when(F.col("field") == field, F.col("usual"))).alias(
                f"usual_{field}"
            )
            for field in _PRODUCT_FIELDS
        )
    )
    deviations = with_medians.withColumn(
        "level", F.col("level") - F.when(is_product_field, F.col("usual")).otherwise(0)
    )
    ranges = compute_bucket_quantiles(
        deviations.dropna(subset="level"),
        ["field"],
        low=_TAIL_QUANTILE,
        high=1 - _TAIL_QUANTILE,
    )
    return materialize(baselines), {row.field: row for row in ranges.collect()}


def _levels_outside_range(field: str, normal_range: Row | None) -> Column:
    """Return how many buckets a field lies outside ``normal_range``: negative if inside, null if unknown."""
    if normal_range is None:
        return F.lit(None).cast("int")
    deviation = F.col(f"level_{field}") - (
        F.col(f"usual_{field}") if field in _PRODUCT_FIELDS else 0
    )
    return F.greatest(normal_range.low - deviation, deviation - normal_range.high)


def _outlier_factor(field: str) -> Column:
    factor = from_log_bucket(F.col(f"excess_{field}"))
    malformed_factor = F.when(F.expr(_MALFORMED_PREDICATES[field]), _ENTRY_ERROR_FACTOR)
    if field != "invoice_date":
        factor = F.when(
            (F.col(field) == 0) & (factor > _ENTRY_ERROR_FACTOR), _ENTRY_ERROR_FACTOR
        ).otherwise(factor)
    return F.greatest(factor, malformed_factor)


def _adjust_for_bulk_orders(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cap a quantity's outlier factor at its deviation from the other quantities on the same invoice."""
    invoices = (
        candidates.filter(F.col("factor_units") > 1).select("invoice_id").distinct()
    )
    quantities = lookup_join(
        ledger.select("line_id", "invoice_id", "units"), invoices, ["invoice_id"]
    )
    bucket = to_log_bucket(F.abs(F.col("units").cast("double")))
    invoice_stats = quantities.groupBy("invoice_id").agg(
        F.sum(bucket).alias("levels"), F.count(bucket).alias("lines")
    )

    leave_one_out_mean = safe_divide(
        F.col("levels") - F.zeroifnull(bucket),
        F.col("lines") - bucket.isNotNull().cast("int"),
    )
    capped_factor = F.least(
        "factor_units", from_log_bucket(F.abs(bucket - leave_one_out_mean))
    )
    factor = F.when(
        F.expr(_MALFORMED_PREDICATES["units"]), F.col("factor_units")
    ).otherwise(capped_factor)
    with_invoice_stats = lookup_join(
        candidates, materialize(invoice_stats), ["invoice_id"], "left"
    )
    return with_invoice_stats.withColumns(
        {"usual_units": leave_one_out_mean, "factor_units": factor}
    )


def _finding_struct(field: str) -> Column:
    if field == "invoice_date":
        expected = F.col("received_at").cast("date")
    else:
        expected = from_log_bucket(F.col(f"usual_{field}")).cast(
            "decimal(38,0)" if field == "units" else "decimal(38,2)"
        )
    return F.struct(
        F.col(f"factor_{field}").alias("factor"),
        F.lit(field).alias("field"),
        F.col(field).cast("string").alias("entered"),
        expected.cast("string").alias("expected"),
    )
