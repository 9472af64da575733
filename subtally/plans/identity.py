"""Identity resolution for payers who use multiple email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.functions.payments import has_valid_device_id, is_promo, is_successful
from subtally.operators.components import connected_components
from subtally.operators.skew import salted_join
from subtally.vocabulary import PLACEHOLDER_EMAIL
from subtally.workspace import materialize


def build_identity_clusters(payments: DataFrame) -> DataFrame:
    """Cluster emails that are linked by shared devices, directly or transitively.

    Each cluster is identified by its smallest email and includes counts of emails, devices and successful
    promos. A high promo count suggests repeat redemptions. Placeholder values do not create links.
    """
    usage = _aggregate_device_usage(payments)
    # Link each email only to its device's smallest email; this yields the same components as linking all pairs.
    owners = (
        usage.filter("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(F.min("email").alias("owner"))
    )
    edges = salted_join(usage, owners, ["device_id"], "left")
    components = connected_components(edges, "email", "owner").withColumnRenamed(
        "node", "email"
    )

    email_totals = edges.groupBy("email").agg(
        F.count_if(F.col("owner") == F.col("email")).alias("devices"),
        F.sum("promos").alias("promos"),
    )
    clustered = materialize(
        email_totals.join(components, "email", "left").selectExpr(
            "email", "coalesce(component, email) AS cluster", "devices", "promos"
        )
    )
    clusters = clustered.groupBy("cluster").agg(
        F.count("*").alias("cluster_emails"),
        F.sum("devices").alias("cluster_devices"),
        F.sum("promos").alias("cluster_promos"),
    )
    return salted_join(
        clustered.select("email", "cluster"), clusters, ["cluster"]
    ).select("email", *clusters.columns)


def _aggregate_device_usage(payments: DataFrame) -> DataFrame:
    """Count distinct successful promos per email and device, grouping invalid device IDs under null."""
    promo_id = F.when(is_promo() & is_successful(), F.col("payment_id"))
    return materialize(
        payments.filter(F.col("email") != PLACEHOLDER_EMAIL)
        .groupBy(
            "email",
            F.when(has_valid_device_id(), F.col("device_id")).alias("device_id"),
        )
        .agg(F.count_distinct(promo_id).alias("promos"))
    )
