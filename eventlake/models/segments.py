"""Maintenance segments: cars clustered by their pressure and fuel behaviour with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators.fleet.alarms import is_low_pressure
from eventlake.session import create_small_dataframe

PROFILE_FEATURES = ("pressure_avg", "fuel_avg", "alarm_share")
SEGMENTS_SCHEMA = (
    "segment_no int, centre array<double>, means array<double>, scales array<double>"
)

_MAX_ITERATIONS = 200
# A k-means restart is only worth its cost while the best fit's unexplained variance ratio exceeds this.
_ACCEPTED_VARIANCE_RATIO = 0.45


def build_car_profiles(readings: DataFrame) -> DataFrame:
    """Compute ``PROFILE_FEATURES`` per car, ignoring readings with a null car id, pressure or efficiency."""
    return (
        readings.dropna(subset=["car_id", "tire_pressure", "fuel_efficiency"])
        .groupBy("car_id")
        .agg(
            F.avg("tire_pressure").alias("pressure_avg"),
            F.avg("fuel_efficiency").alias("fuel_avg"),
            F.avg(is_low_pressure().cast("int")).alias("alarm_share"),
        )
    )


def _standardize_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (F.col(feature) - mean) * scale
        for feature, mean, scale in zip(PROFILE_FEATURES, means, scales)
    ]


def fit_segments(
    profiles: DataFrame, num_segments: int = 4, max_runs: int = 10
) -> DataFrame:
    """Fit k-means on materialized ``profiles`` and return one ``SEGMENTS_SCHEMA`` row per segment.

    Features are standardized as ``(value - mean) * scale``; a constant feature has scale 0. Fewer than
    ``num_segments`` rows are returned only if there are fewer distinct profiles.
    """
    scale_exprs = [
        F.when(F.min(c) != F.max(c), F.try_divide(F.lit(1), F.stddev_pop(c)))
        for c in PROFILE_FEATURES
    ]
    car_count, means, scales = profiles.agg(
        F.count("*"),
        F.array(*(F.zeroifnull(F.avg(c)) for c in PROFILE_FEATURES)),
        F.array(*map(F.zeroifnull, scale_exprs)),
    ).first()
    points = profiles.select(
        F.array(*_standardize_features(means, scales)).alias("features")
    )
    centres = [point for (point,) in points.distinct().take(num_segments + 1)]
    if len(centres) > num_segments:
        total_variance = car_count * sum(scale > 0 for scale in scales)
        vectors = points.select(array_to_vector(F.col("features")).alias("features"))
        fits = []
        for seed in range(max_runs):
            model = KMeans(
                k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-6
            ).fit(vectors)
            empty_segments = num_segments - sum(
                size > 0 for size in model.summary.clusterSizes
            )
            fits.append(
                (
                    empty_segments,
                    model.summary.trainingCost,
                    [c.tolist() for c in model.clusterCenters()],
                )
            )
            if min(fits)[:2] <= (0, _ACCEPTED_VARIANCE_RATIO * total_variance):
                break
        centres = min(fits)[2]
    rows = [
        (segment_no, centre, means, scales)
        for segment_no, centre in enumerate(sorted(centres))
    ]
    return create_small_dataframe(profiles.sparkSession, rows, SEGMENTS_SCHEMA)


def assign_segments(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``segment_no`` of the nearest cluster centre."""
    candidates = []
    for segment in model.collect():
        point = _standardize_features(segment.means, segment.scales)
        distance = sum(
            (value - centre) ** 2 for value, centre in zip(point, segment.centre)
        )
        candidates.append(
            F.struct(
                distance.alias("distance"),
                F.lit(segment.segment_no).alias("segment_no"),
            )
        )
    nearest = (
        F.array_min(F.array(*candidates))["segment_no"]
        if candidates
        else F.lit(None).cast("int")
    )
    return profiles.withColumn("segment_no", nearest)
