"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, greatest, lit, log1p, stddev_pop, struct

from starsmith.plans.sales import compute_order_totals
from starsmith.plans.staging import filter_dated_orders
from starsmith.reports.customers import summarize_purchases
from starsmith.runtime.steps import map_concurrently
from starsmith.sources.locations import SourceLocation, open_sources

_MEASURES = ("recency_days", "order_count", "revenue")


def _with_features(customers: DataFrame) -> DataFrame:
    """Add ``features``: the logarithm of each measure, scaled to mean 0 and variance 1."""
    log_cols = {
        f"scaled_{name}": log1p(greatest(col(name).cast("double"), lit(0.0)))
        for name in _MEASURES
    }
    moments = customers.agg(
        *(struct(avg(value), stddev_pop(value)) for value in log_cols.values())
    ).first()
    scaled = {
        name: (value - mean) / stddev if stddev else lit(0.0)
        for (name, value), (mean, stddev) in zip(log_cols.items(), moments)
    }
    return VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        customers.withColumns(scaled)
    )


def customer_segments(
    spark: SparkSession, source: SourceLocation, segments: int = 5, starts: int = 2
) -> DataFrame:
    """Cluster customers with orders into ``segments`` groups by k-means, keeping the best of ``starts`` runs.

    The features are recency, order count and revenue, each log-transformed and standardized so that the largest
    accounts don't form segments of their own.
    """
    orders = filter_dated_orders(
        compute_order_totals(open_sources(spark, source))
    ).where("customerid IS NOT NULL")
    customers = summarize_purchases(orders).select("customerid", *_MEASURES)
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    customer_features = _with_features(customers)

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
        ).fit(customer_features)

    best_model = min(
        map_concurrently(spark, fit_kmeans, range(starts)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(customer_features).select(*customers.columns, "segment")
