"""K-means customer segmentation based on purchase volume, browsing activity and recency."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.operators.frames import create_local_df
from churnworks.sources.scratch import materialize
from churnworks.sources.warehouse import Warehouse

CENTROID_TABLE = "segment_centres"
CLUSTERING_FEATURES = (
    "order_count",
    "total_amount",
    "event_count",
    "session_count",
    "days_last_event",
)

type Centres = Sequence[Sequence[float]]


def build_behaviour_vectors(features: DataFrame) -> DataFrame:
    """Return each customer's log1p-transformed features, treating nulls and negatives as 0."""
    log_features = [
        F.log1p(F.greatest(name, F.lit(0))).alias(name) for name in CLUSTERING_FEATURES
    ]
    return features.select("user_id", *log_features).distinct()


def fit_segments(
    features: DataFrame, warehouse: Warehouse, k: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's segment and distance to its mean, and save the means as centroids."""
    points = materialize(build_behaviour_vectors(features))
    centroids, means = _fill_empty_clusters(points, _fit_kmeans(points, k, seed), k)
    schema = ", ".join(
        ["segment int", *(f"{name} double" for name in CLUSTERING_FEATURES)]
    )
    centroid_rows = [(segment, *mean) for segment, mean in enumerate(means)]
    warehouse.replace_table(
        CENTROID_TABLE,
        create_local_df(warehouse.spark, centroid_rows, schema).coalesce(1),
    )
    distance = F.sqrt(F.get(_squared_distances(means), "segment")).alias("distance")
    return _with_nearest_centroid(points, centroids).select(
        "user_id", "segment", distance
    )


def assign_segments(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Assign each customer to the nearest stored centroid and return the segment and distance."""
    centroids = (
        warehouse.table(CENTROID_TABLE)
        .orderBy("segment")
        .select(*CLUSTERING_FEATURES)
        .collect()
    )
    assigned = _with_nearest_centroid(build_behaviour_vectors(features), centroids)
    return assigned.select("user_id", "segment", "distance")


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> Centres:
    # Spark's k-means fails when there are fewer distinct points than clusters.
    if (
        len(
            distinct_points := points.select(*CLUSTERING_FEATURES)
            .distinct()
            .take(k + 1)
        )
        <= k
    ):
        return sorted(map(list, distinct_points))
    vectors = points.select(
        array_to_vector(F.array(*CLUSTERING_FEATURES)).alias("features")
    )
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.005).fit(vectors)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _fill_empty_clusters(
    points: DataFrame, centroids: Centres, k: int
) -> tuple[Centres, Centres]:
    """Return the centroids and means of `k` non-empty clusters, or as many as the data allows.

    K-means can produce fewer than `k` clusters, typically when there are many duplicate points.
    Each missing cluster is reseeded with the point farthest from its assigned centroid.
    """
    farthest = F.max(F.array("distance", *CLUSTERING_FEATURES)).alias("farthest")
    mean = F.array(*map(F.avg, CLUSTERING_FEATURES)).alias("mean")
    while True:
        cluster_stats = (
            _with_nearest_centroid(points, centroids)
            .groupBy("segment")
            .agg(mean, farthest)
        )
        nonempty_clusters = sorted(cluster_stats.collect())
        centroids = [centroids[row.segment] for row in nonempty_clusters]
        distance, *outlier = max(
            (row.farthest for row in nonempty_clusters), default=[0]
        )
        if len(centroids) == k or distance < 1e-9:
            return centroids, [row.mean for row in nonempty_clusters]
        centroids.append(outlier)


def _squared_distances(centroids: Centres) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(CLUSTERING_FEATURES, centroid)
        )
        for centroid in centroids
    ]
    return F.expr(f"array({', '.join(distance_exprs)})").cast("array<double>")


def _with_nearest_centroid(points: DataFrame, centroids: Centres) -> DataFrame:
    min_sq_dist = F.array_min("squares")
    segment = (F.array_position("squares", min_sq_dist) - 1).cast("int")
    distances = points.withColumn("squares", _squared_distances(centroids))
    return distances.withColumns(
        {"segment": segment, "distance": F.sqrt(min_sq_dist)}
    ).drop("squares")
