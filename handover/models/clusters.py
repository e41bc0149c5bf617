"""Cluster practices by the distribution of their received records across integration buckets.

Uses Lloyd's k-means, initialized from equal-sized groups of practices ranked by integration speed.
Unlike random initialization, this is deterministic and never does worse than the initial quantile
split. Each iteration collects only one row per cluster to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from handover.functions.literals import array_literal
from handover.functions.outcomes import late_conditions, on_time_conditions
from handover.model import REQUESTER_ODS_CODE
from handover.operators.ordering import with_global_rank
from handover.operators.rows import received

_SHARE_FEATURES = {
    "share_3_days": "integrated_within_3_days",
    "share_8_days": "integrated_within_8_days",
    "share_late": "integrated_late",
    "share_pending": "not_integrated_within_14_days",
}
_CONVERGENCE_TOLERANCE = 0.005

Centroids = Sequence[Sequence[float]]


def cluster_practices(
    transfers: DataFrame, num_clusters: int = 4, min_received: int = 10
) -> DataFrame:
    """Return each practice's four shares, `cluster_no` and `squared_distance` to the cluster mean."""
    points = with_global_rank(
        _compute_practice_shares(transfers, min_received),
        ["share_3_days", "practice_code"],
    )
    num_points, num_distinct = points.agg(
        F.count("*"), F.count_distinct(*_SHARE_FEATURES)
    ).first()
    num_clusters = min(num_clusters, num_distinct)
    if not num_clusters:
        default_columns = {"cluster_no": F.lit(0), "squared_distance": F.lit(0.0)}
        return points.drop("sort_rank").withColumns(default_columns)

    centroids, cluster_means = _fit_kmeans(points, num_points, num_clusters)
    return (
        points.drop("sort_rank")
        .withColumn(
            "cluster_no", _nearest_centroid_index(_squared_distances(centroids))
        )
        .withColumn(
            "squared_distance",
            F.get(_squared_distances(cluster_means), F.col("cluster_no")),
        )
    )


def _compute_practice_shares(transfers: DataFrame, min_received: int) -> DataFrame:
    buckets = on_time_conditions() | late_conditions()
    row_count = F.count("*")
    shares = [
        (F.count_if(buckets[bucket]) / row_count).alias(name)
        for name, bucket in _SHARE_FEATURES.items()
    ]
    return (
        received(transfers)
        .filter(F.isnotnull(REQUESTER_ODS_CODE))
        .groupBy(F.col(REQUESTER_ODS_CODE).alias("practice_code"))
        .agg(row_count.alias("received"), *shares)
        .filter(F.col("received") >= min_received)
        .drop("received")
    )


def _fit_kmeans(
    points: DataFrame, num_points: int, num_clusters: int
) -> tuple[Centroids, Centroids]:
    """Return the centroids used to assign points and the means of the resulting clusters.

    Stops when the fraction of reassigned points is within the tolerance. Every iteration that
    reassigns a point lowers the sum of squared distances, so convergence is guaranteed.
    """
    assignment = F.expr(f"(sort_rank - 1) * {num_clusters} DIV {num_points}")
    centroids = [
        summary.mean
        for summary in _summarize_clusters(points, assignment, assignment, F.lit(0.0))
    ]
    prev_centroids: Centroids = []
    while True:
        distances = _squared_distances(centroids)
        prev_assignment, assignment = assignment, _nearest_centroid_index(distances)
        summaries = _summarize_clusters(
            points, assignment, prev_assignment, F.array_min(distances)
        )
        if (
            prev_centroids
            and sum(summary.moved for summary in summaries)
            <= _CONVERGENCE_TOLERANCE * num_points
        ):
            return prev_centroids, centroids
        prev_centroids = centroids
        centroids = [summary.mean for summary in summaries]
        if len(centroids) < num_clusters:
            # Reseed an empty cluster with the point farthest from its assigned centroid.
            prev_centroids = []
            centroids = [
                *centroids,
                max(summary.farthest for summary in summaries).point,
            ]


def _summarize_clusters(
    points: DataFrame, assignment: Column, prev_assignment: Column, distance: Column
) -> list[Row]:
    """Collect each cluster's mean, farthest point and number of points reassigned to it."""
    assigned = points.withColumns(
        {"cluster": assignment, "before": prev_assignment, "distance": distance}
    )
    summaries = assigned.groupBy("cluster").agg(
        F.array(*map(F.avg, _SHARE_FEATURES)).alias("mean"),
        F.expr("count_if(cluster <> before)").alias("moved"),
        F.max(F.struct("distance", F.array(*_SHARE_FEATURES).alias("point"))).alias(
            "farthest"
        ),
    )
    return sorted(summaries.collect())


def _squared_distances(centroids: Centroids) -> Column:
    """Return an array of the squared distances from a point to each centroid."""

    def squared_distance_to(centroid: Column) -> Column:
        return sum(
            (F.col(feature) - centroid[axis]) ** 2
            for axis, feature in enumerate(_SHARE_FEATURES)
        )

    return F.transform(array_literal(centroids, "array<double>"), squared_distance_to)


def _nearest_centroid_index(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
