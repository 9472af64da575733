"""Segment payers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.functions.numbers import sum_money
from subtally.functions.payments import is_successful
from subtally.periods import Period
from subtally.sinks.tables import publish_table
from subtally.vocabulary import PLACEHOLDER_EMAIL
from subtally.workspace import materialize

RFM_COLUMNS = ("recency_days", "payments", "revenue")


def compute_payer_rfm(payments: DataFrame, as_of: date) -> DataFrame:
    """Compute each payer's RFM metrics from successful payments before ``as_of``, excluding the placeholder email."""
    return (
        Period(end=as_of)
        .select(payments, "paid_at")
        .filter((F.col("email") != PLACEHOLDER_EMAIL) & is_successful())
        .select("payment_id", "email", "paid_at", "amount")
        .distinct()
        .groupBy("email")
        .agg(
            F.datediff(F.lit(as_of), F.max("paid_at")).alias("recency_days"),
            F.count("*").alias("payments"),
            sum_money("amount").alias("revenue"),
        )
    )


def segment_payers(
    payments: DataFrame, as_of: date, output_path: str, num_segments: int = 5
) -> DataFrame:
    """Publish ``payers`` with their segment assignments, and ``segments`` with their sizes and centroids.

    Segments are k-means clusters of the log-transformed, standardized RFM metrics, numbered by ascending
    revenue. Centroids are reported in the original units.
    """
    payers = materialize(compute_payer_rfm(payments, as_of))
    log_features = {
        name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    }
    segmented = _cluster(payers, list(log_features.values()), num_segments)
    segmented = publish_table(
        segmented.select(*payers.columns, "segment"), f"{output_path}/payers"
    )
    centroids = (
        F.expm1(F.avg(feature)).alias(name) for name, feature in log_features.items()
    )
    publish_table(
        segmented.groupBy("segment").agg(F.count("*").alias("payers"), *centroids),
        f"{output_path}/segments",
    )
    return segmented


def _cluster(payers: DataFrame, features: list[Column], num_segments: int) -> DataFrame:
    feature_stats = payers.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return payers.withColumn("segment", F.lit(0))
    scaled_features = (
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    )
    points = payers.withColumn("point", array_to_vector(F.array(*scaled_features)))
    # Tiered pricing gives many payers the same feature vector, so train on distinct vectors weighted by count.
    weighted_points = points.groupBy("point").count()
    model = KMeans(
        k=num_segments,
        featuresCol="point",
        weightCol="count",
        seed=0,
        maxIter=50,
        tol=1e-2,
    ).fit(weighted_points)
    revenues = [
        centroid[RFM_COLUMNS.index("revenue")] for centroid in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(range(len(revenues)), key=revenues.__getitem__)
    segment_ids = F.lit(
        [clusters_by_revenue.index(cluster) for cluster in range(len(revenues))]
    )
    return model.transform(points).withColumn(
        "segment", F.get(segment_ids, "prediction")
    )
