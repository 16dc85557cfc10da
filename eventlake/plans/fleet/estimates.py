"""Approximate fleet metrics from fixed-size sketches: distinct cars, percentiles and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.numbers import distinct_sketch
from eventlake.functions.time import DAY, HOUR, period_start
from eventlake.operators.fleet import telemetry
from eventlake.operators.fleet.alarms import is_low_pressure
from eventlake.plans.fleet.car_reports import load_pressure_readings
from eventlake.plans.fleet.fuel_reports import load_enriched_readings
from eventlake.session import materialize
from eventlake.sources.snapshots import SnapshotTable
from eventlake.sources.tables import read_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def build_hourly_car_sketches(messages: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the ``active`` and ``alarmed`` cars for each ``hour``."""
    readings = telemetry.well_formed(messages).where(F.col("car_id") != "")
    return readings.groupBy(period_start("enqueued_at", HOUR).alias("hour")).agg(
        distinct_sketch(F.col("car_id")).alias("active"),
        distinct_sketch(F.when(is_low_pressure(), F.col("car_id"))).alias("alarmed"),
    )


def estimate_active_cars(sketches: DataFrame) -> DataFrame:
    """Estimate distinct car counts per hour, per day and overall by merging hourly sketches."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(f"{sketch_col}_cars")
        for sketch_col in ("active", "alarmed")
    ]
    periods = F.create_map(
        F.lit("hour"), F.col("hour"), F.lit("day"), period_start("hour", DAY)
    )
    by_period = sketches.select("*", F.explode(periods).alias("grain", "period_start"))
    overall = sketches.agg(F.lit("all").alias("grain"), *estimates)
    return (
        by_period.groupBy("grain", "period_start")
        .agg(*estimates)
        .unionByName(overall, allowMissingColumns=True)
    )


def active_cars_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active and alarmed cars per hour, per day and overall."""
    sketches = build_hourly_car_sketches(read_table(spark, data_dir, "fleet_messages"))
    return estimate_active_cars(
        SnapshotTable.in_work_folder(spark, "car-sketches").replace(sketches)
    )


def fuel_quantiles_approx(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate efficiency and pressure percentiles per weather condition (0.01% rank error) to set alarm thresholds."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("readings"),
            F.percentile_approx(F.col(metric).cast("double"), quantiles).alias(
                "estimates"
            ),
        )
        for metric in ("fuel_efficiency", "tire_pressure")
    ]
    readings = load_enriched_readings(spark, data_dir).dropna(
        subset="weather_condition"
    )
    percentile_col = F.lit(list(percentiles))[F.col("position")].alias("pct")
    return (
        readings.groupBy("weather_condition")
        .agg(F.array(*summaries).alias("summaries"))
        .select("weather_condition", F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .select("weather_condition", "metric", percentile_col, "readings", "estimate")
    )


def frequent_alarm_cars_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Return the cars that account for at least ``min_share`` of all low-pressure alarms.

    Deduplication already shuffles the alarms, and counting per car is cheaper than that shuffle. A sketch
    would save nothing here, so the counts are exact.
    """
    alarms = telemetry.deduplicate_messages(
        load_pressure_readings(spark, data_dir).where(is_low_pressure()), "car_id"
    )
    counts = materialize(alarms.groupBy("car_id").agg(F.count("*").alias("alarms")))
    total = counts.agg(F.sum("alarms")).first()[0] or 0
    return counts.where(F.col("alarms") >= min_share * total).withColumn(
        "total_alarms", F.lit(total).cast("bigint")
    )
