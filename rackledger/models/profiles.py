"""Cluster pools by daily utilization profile to distinguish idle, steady, daytime and overnight capacity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackledger.functions.dates import HOURS_PER_DAY
from rackledger.functions.numeric import has_multiple_values
from rackledger.models.training import MAX_ITERATIONS
from rackledger.operators.series import array_sum
from rackledger.sources.workspace import materialize
from rackledger.usage.utilization import has_plausible_utilization

_PROFILES_PER_TASK = 200_000


def build_daily_profiles(usage: DataFrame) -> DataFrame:
    """Build each pool's ``profile`` of mean utilization by hour of day. Pools missing any hour are excluded."""
    return (
        usage.filter(has_plausible_utilization() & F.col("pool_id").isNotNull())
        .groupBy("pool_id", F.hour("timestamp_utc").alias("hour_of_day"))
        .agg(F.avg("gpu_utilization_pct").alias("mean"))
        .groupBy("pool_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour_of_day", "mean")))["mean"].alias(
                "profile"
            )
        )
        .filter(F.size("profile") == HOURS_PER_DAY)
        .withColumn("mean_utilization_pct", array_sum(F.col("profile")) / HOURS_PER_DAY)
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Run k-means to convergence and add each profile's cluster label as ``group``."""
    features_df = materialize(profiles).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    count, has_distinct_profiles = features_df.agg(
        F.count("*"), has_multiple_values("profile")
    ).first()
    if not has_distinct_profiles:
        return features_df.drop("features").withColumn("group", F.lit(0))
    # Initial centroids are sampled per partition. Partition and sort by pool_id to make them deterministic.
    partitioned_df = features_df.repartition(
        count // _PROFILES_PER_TASK + 1, "pool_id"
    ).sortWithinPartitions("pool_id")
    model = KMeans(
        k=num_clusters, maxIter=MAX_ITERATIONS, tol=1e-9, seed=0, predictionCol="group"
    ).fit(partitioned_df)
    return model.transform(features_df).drop("features")


def summarize_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size and ``mean_profile``, with ``cluster`` numbered by ascending utilization."""
    mean_profile = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
    )
    return (
        clustered_df.groupBy("group")
        .agg(F.count("*").alias("pools"), mean_profile.alias("mean_profile"))
        .withColumn(
            "cluster",
            F.row_number().over(
                Window.orderBy(array_sum(F.col("mean_profile")), "group")
            )
            - 1,
        )
    )


def assign_clusters(clustered_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Return each pool's cluster and the Euclidean distance from its profile to the centroid."""
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda value, mean: F.pow(value - mean, 2)
    )
    distance = F.sqrt(array_sum(squared_diffs)).alias("distance")
    return clustered_df.join(summary_df, "group", "left").select(
        "pool_id", "mean_utilization_pct", "cluster", distance
    )
