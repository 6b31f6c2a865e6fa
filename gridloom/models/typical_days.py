"""Find typical days by clustering normalized daily power profiles with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.analytics.points import POWER, get_points, get_points_by_week
from gridloom.functions.times import hour_start
from gridloom.functions.values import array_literal
from gridloom.models.profiles import HOURS, hourly_profile, distance
from gridloom.scaling.joins import estimate_fact_tasks, fits_single_task, lookup_join
from gridloom.scaling.scratch import materialize, write_table
from gridloom.scaling.windows import BLOCK
from gridloom.schemas import INSTALLATION_KEY, SERIES_KEY

# Minimum fraction of days that must be assigned to their nearest centroid.
_CONVERGENCE_THRESHOLD = 0.95


def normalize_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return the hourly power profile of each unit and day, divided by its peak.

    Only days with a reading at all 24 full hours and a positive peak are included. Inputs too large
    for a single task are partitioned by week, and each day is aggregated within its week's partition.
    """
    hourly_readings = readings.filter(
        (F.col("ts") == hour_start(F.col("ts"))) & (F.col("parameter_name") == POWER)
    )
    if fits_single_task(hourly_readings):
        hourly_points = get_points(hourly_readings)
        group_keys = INSTALLATION_KEY
    else:
        hourly_points = get_points_by_week(hourly_readings)
        group_keys = (*SERIES_KEY, BLOCK)
    peak = F.col("peak")
    return (
        hourly_points.withColumn("hour", F.hour("ts"))
        .groupBy(*group_keys, F.col("ts").cast("date").alias("day_date"))
        .agg(
            F.count("*").alias("hours"),
            F.max("val").alias("peak"),
            hourly_profile("val").alias("day"),
        )
        .filter((F.col("hours") == len(HOURS)) & (peak > 0))
        .select(
            *INSTALLATION_KEY,
            "day_date",
            F.transform("day", lambda val: val / peak).alias("shape"),
        )
    )


def typical_days(
    readings: DataFrame,
    centroids_path: str,
    num_clusters: int = 8,
    seed: int = 1,
    iterations: int = 40,
) -> DataFrame:
    """Assign each day a ``cluster_no`` and compute its ``distance`` to that cluster's centroid.

    The centroids are written to ``centroids_path``. There are fewer than ``num_clusters`` only if
    there are fewer distinct profiles. If more than 5 percent of days are closer to another cluster's
    centroid after ``iterations``, additional iterations are run.
    """
    profiles = materialize(normalize_daily_profiles(readings), "shapes")
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_no", F.lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector("shape"))
        k_means = KMeans(
            k=num_clusters,
            predictionCol="cluster_no",
            maxIter=iterations,
            tol=1e-2,
            seed=seed,
        )
        assignments = _refine_clusters(
            k_means.fit(vectors).transform(vectors), num_clusters
        )
    centroids = write_table(_compute_centroids(assignments), centroids_path)
    return _with_centroid_distance(assignments, centroids).select(
        *INSTALLATION_KEY, "day_date", "cluster_no", "distance"
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    centroid = F.array(*[F.avg(F.col("shape")[hour]) for hour in HOURS])
    return assignments.groupBy("cluster_no").agg(
        F.count("*").alias("days"), centroid.alias("mean_shape")
    )


def _with_centroid_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    joined = lookup_join(
        assignments, centroids, ["cluster_no"], tasks=estimate_fact_tasks(assignments)
    )
    return joined.withColumn("distance", distance(F.col("shape"), F.col("mean_shape")))


def _refine_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Reassign each day to its nearest centroid until the convergence threshold is met."""
    while True:
        assignments = _fill_empty_clusters(assignments, num_clusters)
        centroids = [
            row.mean_shape for row in sorted(_compute_centroids(assignments).collect())
        ]
        centroid_array = array_literal(centroids, "array<double>")
        with_distances = assignments.withColumn(
            "distances",
            F.transform(
                centroid_array, lambda centroid: distance(F.col("shape"), centroid)
            ),
        )
        min_distance = F.array_min("distances")
        is_stable = F.get("distances", "cluster_no") <= min_distance + 1e-12
        if (
            with_distances.agg(F.avg(is_stable.cast("int"))).first()[0]
            >= _CONVERGENCE_THRESHOLD
        ):
            return assignments
        nearest_cluster = (F.array_position("distances", min_distance) - 1).cast("int")
        assignments = materialize(
            with_distances.withColumn("cluster_no", nearest_cluster).drop(
                "distances", "features"
            ),
            "days",
        )


def _fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Renumber clusters consecutively and seed each empty one with the profile farthest from its centroid.

    K-means leaves clusters empty when most days are duplicates of a few profiles.
    """
    used_clusters = sorted(
        row.cluster_no for row in assignments.select("cluster_no").distinct().collect()
    )
    dense_cluster_no = (
        F.array_position(F.lit(used_clusters), F.col("cluster_no")) - 1
    ).cast("int")
    assignments = assignments.withColumn("cluster_no", dense_cluster_no)
    for empty_cluster_no in range(len(used_clusters), num_clusters):
        mixed_flags = assignments.groupBy("cluster_no").agg(
            (F.min("shape") != F.max("shape")).alias("mixed")
        )
        centroids = _compute_centroids(assignments).join(
            mixed_flags.filter("mixed"), "cluster_no"
        )
        candidates = _with_centroid_distance(
            assignments, materialize(centroids, "means")
        )
        farthest = candidates.orderBy(F.desc("distance"), "shape").first()
        if farthest is None:
            break
        new_cluster_no = F.when(
            F.col("shape") == F.lit(farthest.shape), empty_cluster_no
        ).otherwise(F.col("cluster_no"))
        assignments = assignments.withColumn("cluster_no", new_cluster_no)
    return assignments
