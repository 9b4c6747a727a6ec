"""Cluster countries and regions by their disorder prevalence profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.schemas import DISORDER_COLUMNS
from zonelake.storage.scratch import materialize

_PROFILES_PER_TASK = 100_000
_MAX_ITERATIONS = 300
_SEEDS = range(20)


def build_standardized_profiles(prevalence: DataFrame) -> DataFrame:
    """Build each entity's `profile`: its mean for every disorder, as a z-score across entities.

    The result is partitioned and sorted by entity, so that a seeded fit does not depend on the
    input partitioning.
    """
    mean_exprs = (F.avg(name).alias(name) for name in DISORDER_COLUMNS)
    means = materialize(prevalence.groupBy("entity").agg(*mean_exprs).dropna())
    stats_exprs = (
        f"struct(avg({name}), stddev_pop({name}))" for name in DISORDER_COLUMNS
    )
    count, *stats = means.selectExpr("count(*)", *stats_exprs).first()
    # Treat a dimension as constant if it varies only by floating-point noise.
    z_scores = (
        (
            (F.col(name) - mean) / stddev
            if count and stddev > 1e-12 * abs(mean)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(DISORDER_COLUMNS, stats)
    )
    profiles = means.select("entity", F.array(*z_scores).alias("profile"))
    num_partitions = count // _PROFILES_PER_TASK + 1
    return profiles.repartition(num_partitions, "entity").sortWithinPartitions("entity")


def cluster_entities(prevalence: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each entity's k-means `cluster_id` and its distance from the cluster centroid."""
    assignments = _assign_clusters(
        build_standardized_profiles(prevalence), num_clusters
    )
    dimensions = range(len(DISORDER_COLUMNS))
    centroid_sql = ", ".join(f"avg(profile[{i}])" for i in dimensions)
    centroids = assignments.groupBy("cluster_id").agg(
        F.expr(f"array({centroid_sql}) AS centre")
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{i}] - centre[{i}], 2)" for i in dimensions
    )
    return assignments.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "entity", "cluster_id", f"sqrt({squared_distance_sql}) AS centre_distance"
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    k = profiles.select("profile").distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    # K-means can leave a cluster empty; retry with another seed when it does.
    for seed in _SEEDS:
        k_means = KMeans(
            k=k, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="cluster_id"
        )
        model = k_means.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    else:
        raise RuntimeError(
            f"No start of k-means filled all {k} clusters; ask for fewer."
        )
    return model.transform(points)
