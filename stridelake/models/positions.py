"""Cluster phone carrying positions. Averaged over several seconds, the axes give the direction of gravity."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
)

from stridelake.functions.instants import SECOND, period_start
from stridelake.functions.sensors import AXES, has_finite_axes
from stridelake.operators.rows import present
from stridelake.plans.zones import filter_by_consent
from stridelake.session import run_concurrently
from stridelake.sources.scratch import materialize

MEANS = [f"mean_{axis}" for axis in AXES]

log = logging.getLogger(__name__)

# Only corrupt readings get this large, and their squared distances would overflow.
_MAX_ABS_COORDINATE = 1e100


def window_means(
    motion: DataFrame,
    customers: DataFrame,
    window_ms: int = 10 * SECOND,
    min_readings: int = 10,
) -> DataFrame:
    """Average each axis per consenting user and tumbling window with at least `min_readings` valid readings."""
    windows = (
        motion.filter(present("timestamp_") & has_finite_axes())
        .groupBy("user_", period_start("timestamp_", window_ms).alias("window_start"))
        .agg(
            count("*").alias("readings"),
            *(avg(axis).alias(mean) for axis, mean in zip(AXES, MEANS)),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )
    return filter_by_consent(windows, customers, like=motion)


def fit_centroids(
    points: DataFrame, num_clusters: int, restarts: int = 4
) -> list[tuple[float, ...]]:
    """Return up to `num_clusters` distinct centroids, sorted, from the best of several k-means runs.

    A single run can converge to a poor local optimum. Corrupt points are excluded and counted in a warning.
    """
    is_corrupt = greatest(*map(F.abs, MEANS)) > _MAX_ABS_COORDINATE
    valid_count, corrupt_count = points.agg(
        count_if(~is_corrupt), count_if(is_corrupt)
    ).first()
    if corrupt_count:
        log.warning(
            "%d windows have corrupt means and are not learnt from", corrupt_count
        )
    if not valid_count:
        return []
    assembler = VectorAssembler(inputCols=MEANS, outputCol="features")
    vectors = assembler.transform(points.filter(~is_corrupt)).select("features")

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, initSteps=num_clusters, tol=1e-3).fit(
            vectors
        )

    best_model = min(
        run_concurrently(points.sparkSession, fit, range(restarts)),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(
        {tuple(centroid.tolist()) for centroid in best_model.clusterCenters()}
    )


def assign_clusters(points: DataFrame, centroids: list[tuple[float, ...]]) -> DataFrame:
    """Add the `cluster_id` and coordinates of the nearest centroid to each point."""
    candidates = [
        struct(
            sum(
                F.pow(col(mean) - value, 2) for mean, value in zip(MEANS, centroid)
            ).alias("distance"),
            lit(cluster_id).alias("cluster_id"),
            *(
                lit(value).alias(f"centre_{axis}")
                for axis, value in zip(AXES, centroid)
            ),
        )
        for cluster_id, centroid in enumerate(centroids or [(0.0, 0.0, 0.0)])
    ]
    nearest = points.withColumn("nearest", array_min(array(*candidates)))
    return nearest.select(*points.columns, "nearest.*").drop("distance")


def cluster_phone_positions(
    motion: DataFrame, customers: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Fit `num_clusters` centroids to all `window_means` and assign each window to the nearest one."""
    points = materialize(window_means(motion, customers))
    return assign_clusters(points, fit_centroids(points, num_clusters))
