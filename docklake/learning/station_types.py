"""Cluster stations into types, such as home, work and evening stations, by their daily occupancy profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.functions import clock
from docklake.network import PARIS, Network
from docklake.plans.profiling import with_fill_ratio
from docklake.sources.storage import materialise
from docklake.sources.table import TableSpec
from docklake.sources.warehouse import Warehouse

STATION_TYPES = TableSpec(
    "station_types",
    "cluster_id int, station_count bigint, mean_profile array<double>",
    key=("cluster_id",),
)

TYPES = 4
_HOURS = 24
_SEED = 1
_PROFILES_PER_TASK = 100_000
# Floating-point means vary slightly with row order. Rounding makes equal profiles compare equal in every run.
_ROUNDED_PROFILE_SQL = "transform(profile, fill -> round(fill, 9))"


def build_occupancy_profiles(
    snapshots: DataFrame, network: Network = PARIS
) -> DataFrame:
    """Build each station's ``profile`` of mean fill ratio per local hour, dropping stations without all 24 hours."""
    return (
        with_fill_ratio(snapshots.filter("stationcode IS NOT NULL"))
        .groupBy(
            "stationcode",
            clock.local_hour("ingest_time", network.time_zone).alias("local_hour"),
        )
        .agg(F.avg("fill").alias("fill"))
        .groupBy(F.col("stationcode").alias("station_code"))
        .agg(
            F.expr("sort_array(collect_list(struct(local_hour, fill))).fill AS profile")
        )
        .filter(F.size("profile") == _HOURS)
    )


def _euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """Return the Euclidean distance between two arrays."""
    squared_diffs = F.zip_with(a, b, lambda x, y: F.pow(x - y, 2))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _with_nearest_centroid(
    profiles: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    """Add the nearest centroid's ``cluster_id`` and the distance to it (``gap``)."""
    distances = F.transform(
        F.lit(centroids).cast("array<array<double>>"),
        lambda centroid: _euclidean_distance("features", centroid),
    )
    return profiles.withColumn("gaps", distances).selectExpr(
        *profiles.columns,
        "int(array_position(gaps, array_min(gaps)) - 1) AS cluster_id",
        "array_min(gaps) AS gap",
    )


def _fit_centroids(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means centroids. With at most ``num_clusters`` distinct profiles, each profile is its own centroid."""
    distinct_profiles = profiles.groupBy("features").agg(F.count("*").alias("stations"))
    num_distinct = distinct_profiles.count()
    if num_distinct <= num_clusters:
        return sorted(row.features for row in distinct_profiles.collect())
    # Seeded initialisation samples per partition, so partitioning and row order must depend only on the profiles.
    repartitioned = distinct_profiles.repartition(
        4 + num_distinct // _PROFILES_PER_TASK, "features"
    ).sortWithinPartitions("features")
    vectors = materialise(repartitioned).withColumn(
        "features", array_to_vector("features")
    )
    model = KMeans(
        k=num_clusters, initSteps=num_clusters, seed=_SEED, weightCol="stations"
    ).fit(vectors)
    return _reseed_empty_clusters(
        profiles,
        sorted(centroid.tolist() for centroid in model.clusterCenters()),
        num_clusters,
    )


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Reseed empty clusters one at a time with the profile farthest from its nearest centroid."""
    farthest = F.max(F.struct("gap", "features"))
    while True:
        farthest_by_cluster = dict(
            _with_nearest_centroid(profiles, centroids)
            .groupBy("cluster_id")
            .agg(farthest)
            .collect()
        )
        centroids = [
            centroids[cluster_id] for cluster_id in sorted(farthest_by_cluster)
        ]
        max_distance, outlier = max(farthest_by_cluster.values())
        if len(centroids) == num_clusters or max_distance == 0:
            return centroids
        centroids.append(outlier)


def cluster_stations(warehouse: Warehouse, num_clusters: int = TYPES) -> DataFrame:
    """Store each cluster's mean profile, and return each station's cluster and its distance from that mean."""
    unrounded_profiles = build_occupancy_profiles(
        warehouse.snapshots(), warehouse.network
    )
    profiles = materialise(
        unrounded_profiles.withColumn("features", F.expr(_ROUNDED_PROFILE_SQL))
    )
    assignments = _with_nearest_centroid(
        profiles, _fit_centroids(profiles, num_clusters)
    )
    mean_profile = F.array(
        *(F.expr(f"avg(profile[{hour}])") for hour in range(_HOURS))
    ).alias("mean_profile")
    cluster_means = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("station_count"), mean_profile
    )
    # Safe to broadcast: the table has one row per cluster.
    stored_means = F.broadcast(warehouse[STATION_TYPES].replace(cluster_means).read())
    return assignments.join(stored_means, "cluster_id").select(
        "station_code",
        F.expr(
            f"aggregate(profile, 0D, (total, fill) -> total + fill) / {_HOURS} AS mean_fill"
        ),
        "cluster_id",
        _euclidean_distance("profile", "mean_profile").alias("distance"),
    )
