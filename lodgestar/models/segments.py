"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.money import sum_money
from lodgestar.session import materialize
from lodgestar.sources.literals import create_literal_df

MEASURES = ("bills", "total_spent", "recency_days")
SEED = 20230101
MAX_ITERATIONS = 100
CENTRE_TOLERANCE = 2e-3
CUSTOMERS_PER_PARTITION = 20_000
MAX_PARTITIONS = 10_000

SCALING_SCHEMA = "feature string, mean double, deviation double"
CENTRES_SCHEMA = (
    "segment int, customers bigint, mean_spent double, centre array<double>"
)


@dataclass(frozen=True)
class Segmentation:
    """Segment assignments, plus the feature scaling and cluster centres needed to assign new customers."""

    customers: DataFrame
    scaling: DataFrame
    centres: DataFrame


def customer_activity(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each billed customer's bill count, total spend and recency as of the latest bill overall."""
    latest_date = bills.agg(F.max("transaction_date")).scalar()
    activity = bills.groupBy("customer_id").agg(
        F.count("*").alias("bills"),
        sum_money("amount").alias("total_spent"),
        F.max("transaction_date").alias("last_bill"),
    )
    matched = activity.join(customers.selectExpr("id AS customer_id"), "customer_id")
    return matched.withColumn(
        "recency_days", F.datediff(latest_date, "last_bill")
    ).drop("last_bill")


def segment_customers(activity: DataFrame, num_segments: int = 5) -> Segmentation:
    """Cluster customers on their standardised log measures. Segments are numbered by ascending spend."""
    spark = activity.sparkSession
    activity = materialize(activity)
    log_features = [F.expr(f"log1p(greatest({measure}, 0))") for measure in MEASURES]
    # Round away floating-point noise from summation order, which varies between runs.
    moments = [
        F.array(F.round(F.avg(feature), 9), F.round(F.stddev_pop(feature), 9))
        for feature in log_features
    ]
    customer_count, *feature_stats = activity.agg(F.count("*"), *moments).first()
    scaling = [
        {"feature": measure, "mean": mean, "deviation": stddev}
        for measure, (mean, stddev) in zip(MEASURES, feature_stats)
    ]
    centres = []
    segmented = activity.withColumn("segment", F.lit(1))
    if customer_count:
        scaled = [
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(log_features, feature_stats)
        ]
        features = activity.withColumn("features", array_to_vector(F.array(*scaled)))
        segmented, centres = _fit_clusters(features, customer_count, num_segments)
    return Segmentation(
        segmented,
        create_literal_df(spark, scaling, SCALING_SCHEMA),
        create_literal_df(spark, centres, CENTRES_SCHEMA),
    )


def _fit_clusters(
    features: DataFrame, customer_count: int, num_segments: int
) -> tuple[DataFrame, list[dict]]:
    # Seeded initialisation depends on partitioning and row order, so derive both from the data
    # alone. This makes the segments reproducible on any Spark cluster.
    num_partitions = min(
        math.ceil(customer_count / CUSTOMERS_PER_PARTITION), MAX_PARTITIONS
    )
    training = features.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    # Unlike the block solver, the row solver handles fewer distinct feature vectors than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        tol=CENTRE_TOLERANCE,
        solver="row",
    )
    model = kmeans.fit(training)
    predictions = model.transform(features)

    cluster_stats = (
        predictions.groupBy("prediction")
        .agg(F.avg("total_spent"), F.count("*"))
        .collect()
    )
    clusters_by_spend = sorted(cluster_stats, key=lambda row: (row[1], row[0]))
    centre_vectors = [centre.tolist() for centre in model.clusterCenters()]
    centres = [
        {
            "segment": segment,
            "customers": size,
            "mean_spent": float(mean_spent),
            "centre": centre_vectors[cluster_id],
        }
        for segment, (cluster_id, mean_spent, size) in enumerate(clusters_by_spend, 1)
    ]
    segment = F.array_position(
        F.lit([cluster_id for cluster_id, _, _ in clusters_by_spend]),
        F.col("prediction"),
    )
    return (
        predictions.withColumn("segment", segment.cast("int")).drop(
            "features", "prediction"
        ),
        centres,
    )
