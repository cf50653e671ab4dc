"""Cluster senders into segments by the distribution of names they report.

A profile has one dimension per distinct name, far too many for dense vectors. MLlib's k-means therefore
fits the initial segments on feature-hashed profiles. Lloyd iterations on the full, sparse profiles then
refine them, storing the centroids in a table and computing distances with a join.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count_if,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from roadtally.functions.columns import coalesce_zero, sum_if
from roadtally.operators.costly import with_costly_column
from roadtally.operators.counts import count_names
from roadtally.operators.joins import look_up
from roadtally.operators.messages import filter_keyed, filter_named
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import materialize, stores_result

SEGMENTS = 5
MIN_NAMED_ROWS = 20
HASHED_DIMENSIONS = 256
SENDERS_PER_TASK = 20_000
SEED = 1
# Refinement converges when at most this fraction of senders is closer to another segment's centroid.
MISASSIGNED_FRACTION = 0.02
# Squared distances within this tolerance are treated as equal, to allow for floating-point error.
ROUNDING_TOLERANCE = 1e-13


def build_name_profiles(
    messages: DataFrame, min_named: int = MIN_NAMED_ROWS
) -> DataFrame:
    """Return the ``total`` and ``share`` of each name per sender with at least ``min_named`` named rows."""
    counts = materialize(count_names(filter_keyed(filter_named(messages)), "sender"))
    senders = (
        counts.groupBy("sender")
        .agg(F.sum("total").alias("named"))
        .filter(col("named") >= min_named)
    )
    return counts.join(materialize(senders), "sender").withColumn(
        "share", col("total") / col("named")
    )


@stores_result
def segment(profiles: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Return each sender's ``segment`` and its Euclidean ``distance`` from that segment's centroid."""
    profiles = materialize(profiles)
    members = _fit_initial_segments(profiles, segments)
    while True:
        sizes = dict(members.groupBy("segment").count().collect())
        if not sizes:
            return members.withColumn("distance", lit(0.0))
        distances = _compute_centroid_distances(profiles, members, sizes)
        is_misassigned = col("nearest.squared") < col("squared") - ROUNDING_TOLERANCE
        furthest = F.max(struct(F.round("squared", 13), "sender"))
        misassigned_count, (max_squared_distance, outlier) = distances.agg(
            count_if(is_misassigned), furthest
        ).first()
        empty_segments = set(range(segments)) - sizes.keys()
        # Both reassignments reduce the sum of squared distances, so the loop terminates.
        if empty_segments and max_squared_distance > ROUNDING_TOLERANCE:
            new_segment = when(col("sender") == outlier, min(empty_segments))
        elif misassigned_count > MISASSIGNED_FRACTION * sum(sizes.values()):
            new_segment = when(is_misassigned, col("nearest.segment"))
        else:
            return distances.select(
                "sender", "named", "segment", sqrt("squared").alias("distance")
            )
        members = distances.select(
            "sender", "named", new_segment.otherwise(col("segment")).alias("segment")
        )


def _fit_initial_segments(profiles: DataFrame, segments: int) -> DataFrame:
    senders = profiles.select("sender", "named").distinct()
    sender_count = senders.count()
    if min(sender_count, segments) < 2:
        return materialize(senders.withColumn("segment", lit(0)))
    # K-means initialization depends on partitioning and row order, so fix both for reproducible results.
    num_partitions = sender_count // SENDERS_PER_TASK + 1
    vectors = (
        _hash_features(profiles)
        .repartition(num_partitions, "sender")
        .sortWithinPartitions("sender")
        .persist()
    )
    try:
        model = KMeans(k=segments, seed=SEED, predictionCol="segment").fit(vectors)
        return materialize(model.transform(vectors).drop("features"))
    finally:
        vectors.unpersist()


def _hash_features(profiles: DataFrame) -> DataFrame:
    """Vectorize profiles with signed feature hashing, which preserves distances in expectation."""
    name_hash = xxhash64("name")
    dimension = pmod(name_hash, lit(HASHED_DIMENSIONS)).cast("int").alias("dimension")
    shares = transform(
        sequence(lit(0), lit(HASHED_DIMENSIONS - 1)),
        lambda index: coalesce_zero(try_element_at("totals", index)) / col("named"),
    )
    return (
        profiles.groupBy("sender", "named", dimension)
        .agg(F.sum(when(name_hash < 0, -1).otherwise(1) * col("total")).alias("total"))
        .groupBy("sender", "named")
        .agg(collect_list(struct("dimension", "total")).alias("totals"))
        .transform(with_costly_column, "totals", map_from_entries("totals"))
        .select("sender", "named", array_to_vector(shares).alias("features"))
    )


@stores_result
def _compute_centroid_distances(
    profiles: DataFrame, members: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Return each member's ``squared`` distance from its assigned centroid, and its ``nearest`` centroid."""
    assigned_profiles = materialize(
        profiles.join(members.select("sender", "segment"), "sender")
    )
    centroid_cols = {
        segment_id: col(f"centre_{segment_id}") for segment_id in sorted(sizes)
    }
    means = (
        (sum_if(col("segment") == n, "share") / sizes[n]).alias(f"centre_{n}")
        for n in centroid_cols
    )
    centroids = materialize(
        assigned_profiles.groupBy(col("name").alias("key")).agg(*means)
    )
    squared_norms = centroids.agg(
        *(F.sum(mean**2) for mean in centroid_cols.values())
    ).first()

    share = col("share")
    distances = (
        struct(
            greatest(F.sum(share * (share - 2 * mean)) + squared_norm, lit(0.0)).alias(
                "squared"
            ),
            lit(segment_id).alias("segment"),
        )
        for (segment_id, mean), squared_norm in zip(
            centroid_cols.items(), squared_norms
        )
    )
    own_distance = F.filter(
        "distances", lambda distance: distance["segment"] == col("segment")
    )[0]["squared"]
    return (
        look_up(assigned_profiles, col("name"), centroids)
        .groupBy("sender", "named", "segment")
        .agg(array(*distances).alias("distances"))
        .withColumns(
            {
                "squared": when(
                    own_distance > ROUNDING_TOLERANCE, own_distance
                ).otherwise(0.0),
                "nearest": array_min("distances"),
            }
        )
        .drop("distances")
    )


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the senders into five segments by the names that they report."""
    return segment(build_name_profiles(CAR_MESSAGES.read(spark, data_dir)))
