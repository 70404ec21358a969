"""Cluster products by sales seasonality."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_divide, total
from tillbook.operators.cleaning import clean_numbers_and_dates
from tillbook.operators.totals import aggregate_by_product, filter_dated_totals
from tillbook.storage.scratch import materialize

_MONTH_COLUMNS = [f"month_{month}" for month in range(1, 13)]
_PROFILES_PER_TASK = 250_000


def cluster_product_seasons(
    ledger: DataFrame, num_clusters: int = 4, min_units: int = 100, seed: int = 1
) -> DataFrame:
    """Cluster the products in a raw ledger with k-means, by their share of units in each calendar month.

    Clusters are numbered in order of peak month. ``distance`` is the Euclidean distance from the
    product's monthly shares to its cluster centroid.
    """
    assigned = _with_kmeans_cluster(
        materialize(_build_seasonal_profiles(ledger, min_units)), num_clusters, seed
    )

    centroid_rows = (
        assigned.groupBy("group")
        .agg(F.array(*map(F.avg, _MONTH_COLUMNS)).alias("shares"))
        .collect()
    )
    centroid_rows.sort(key=lambda row: (row.shares.index(max(row.shares)), row.group))
    cluster_ids = F.lit([row.group for row in centroid_rows]).cast("array<int>")
    centroids = F.lit([row.shares for row in centroid_rows]).cast(
        "array<array<double>>"
    )

    squared_diffs = (
        (F.col(month) - F.col("centre")[index]) ** 2
        for index, month in enumerate(_MONTH_COLUMNS)
    )
    return (
        assigned.withColumn(
            "cluster", F.array_position(cluster_ids, F.col("group")) - 1
        )
        .withColumn("centre", F.get(centroids, F.col("cluster").cast("int")))
        .select(
            "product",
            "units",
            "peak_month",
            "cluster",
            F.sqrt(sum(squared_diffs)).alias("distance"),
        )
    )


def _with_kmeans_cluster(
    profiles: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    num_partitions = math.ceil(profiles.count() / _PROFILES_PER_TASK)
    if num_partitions == 0:
        return profiles.withColumn("group", F.lit(0))
    # K-means initialization samples each partition, so partitioning and row order must depend only on the data.
    repartitioned = profiles.repartition(
        num_partitions, "product"
    ).sortWithinPartitions("product")
    points = repartitioned.withColumn(
        "features", array_to_vector(F.array(*_MONTH_COLUMNS))
    )
    # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=100, solver="row", predictionCol="group"
    )
    return k_means.fit(points).transform(points)


def _build_seasonal_profiles(ledger: DataFrame, min_units: int) -> DataFrame:
    lines = filter_dated_totals(
        clean_numbers_and_dates(ledger.filter(F.col("product").isNotNull()))
    ).withColumn("month", F.month("sale_day"))
    monthly_aggs = {
        name: (total, F.when(F.col("month") == month, F.col("units")))
        for month, name in enumerate(_MONTH_COLUMNS, 1)
    }
    products = aggregate_by_product(lines, **monthly_aggs).withColumn(
        "units", sum(map(F.col, _MONTH_COLUMNS))
    )
    return products.filter(F.col("units") >= max(min_units, 1)).select(
        "product",
        "units",
        F.array_position(F.array(*_MONTH_COLUMNS), F.greatest(*_MONTH_COLUMNS)).alias(
            "peak_month"
        ),
        *(safe_divide(month, "units").alias(month) for month in _MONTH_COLUMNS),
    )
