"""Room segmentation by size, for comparing similar rooms across properties."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
)

from roomloom.operators.relational import filter_without_pushdown
from roomloom.plans.feeds.layout import ROOM_KEY
from roomloom.plans.planning.capacity import read_measured_rooms
from roomloom.sources.plain_tables import save_table
from roomloom.sources.workspace import materialize, resolve_output_folder

_FEATURE_COLUMNS = ["log_area", "log_occupancy"]
_MAX_KMEANS_ATTEMPTS = 10


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*_FEATURE_COLUMNS)))


def _assign_clusters(rooms: DataFrame, segments: int) -> DataFrame:
    """Add each room's cluster id as ``prediction``.

    K-means is fitted on the distinct points, weighted by room count. If any cluster is empty, the
    fit is retried with a new random initialization.
    """
    points = _with_features(materialize(rooms.groupBy(*_FEATURE_COLUMNS).count()))
    num_clusters = points.limit(segments).count()
    if num_clusters < 2:
        return rooms.withColumn("prediction", lit(0))
    kmeans = KMeans(k=num_clusters, weightCol="count", maxIter=100, tol=0.005)
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        model = (
            kmeans.setSeed(seed)
            .setInitMode("random" if seed else "k-means||")
            .fit(points)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(_with_features(rooms))
    raise ValueError(
        f"Every start left one of the {num_clusters} segments empty; ask for fewer"
    )


def room_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, *, segments: int = 5
) -> DataFrame:
    """Assign a size segment to each current room with a positive area and occupancy.

    Rooms are clustered on log area and log occupancy, and segments are numbered by ascending
    area. Centroids and room counts are written to the ``segment_centres`` table.
    """
    valid_rooms = filter_without_pushdown(
        read_measured_rooms(spark, data_dir), col("maximumOccupancy") > 0
    )
    rooms = materialize(
        valid_rooms.select(*ROOM_KEY, log("area"), log("maximumOccupancy")).toDF(
            *ROOM_KEY, *_FEATURE_COLUMNS
        )
    )
    clustered = _assign_clusters(rooms, segments)
    cluster_stats = clustered.groupBy("prediction").agg(
        *(avg(name).alias(name) for name in _FEATURE_COLUMNS),
        count("*").alias("room_count"),
    )
    # With one row per cluster, the data is small enough to sort in a single array and broadcast.
    sorted_clusters = sort_array(
        collect_list(struct(*_FEATURE_COLUMNS, "room_count", "prediction"))
    )
    ranked_clusters = cluster_stats.agg(
        posexplode(sorted_clusters).alias("position", "centre")
    )
    centroids = save_table(
        ranked_clusters.select((col("position") + 1).alias("segment"), "centre.*"),
        f"{resolve_output_folder(spark, output)}/segment_centres",
    )
    segment_lookup = broadcast(centroids.select("prediction", "segment"))
    return clustered.join(segment_lookup, "prediction").select(*ROOM_KEY, "segment")
