"""Fuel efficiency reports that compare enriched readings with the mean for the same weather condition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions import moments
from eventlake.functions.time import DAY, HOUR, MINUTE, period_start, utc_date
from eventlake.operators.fleet import fuel
from eventlake.operators.fleet.telemetry import SENSOR_FIELDS, parse_readings
from eventlake.operators.lookup import Lookup
from eventlake.session import materialize, new_work_dir
from eventlake.sources.snapshots import SnapshotTable
from eventlake.sources.tables import read_table

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def load_enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all enriched messages and parse them permissively."""
    return parse_readings(read_table(spark, data_dir, "enriched_messages"))


def run_readings_load(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the ``readings`` table, partitioned by enqueue date, and return the stored rows."""
    readings = load_enriched_readings(spark, data_dir).select(
        "message_id",
        "enqueued_at",
        *SENSOR_FIELDS.values(),
        "weather_condition",
        utc_date("enqueued_at").alias("enqueue_date"),
    )
    return SnapshotTable(spark, f"{output_dir}/readings", "enqueue_date").replace(
        readings
    )


def readings_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a typed table with one row per enriched message, including those with malformed bodies."""
    return run_readings_load(spark, data_dir, new_work_dir(spark, "readings")).drop(
        "enqueue_date"
    )


def fuel_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sample stddev of fuel efficiency per 10-second window and weather condition."""
    return fuel.fuel_stats(load_enriched_readings(spark, data_dir))


def fuel_window_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings above or below the mean for their window and weather condition."""
    readings = fuel.materialize_comparable(
        load_enriched_readings(spark, data_dir), "car_id"
    )
    outliers = fuel.filter_fuel_outliers(readings, direction="either")
    direction = (
        F.when(fuel.deviates_from_mean("above"), "above")
        .otherwise("below")
        .alias("direction")
    )
    return outliers.select(
        "message_id",
        "car_id",
        *fuel.GROUP_KEYS,
        "fuel_efficiency",
        "fuel_avg",
        direction,
    )


def fuel_deviation_outliers(
    spark: SparkSession, data_dir: str, max_deviations: float = 2.0
) -> DataFrame:
    """Return readings whose absolute z-score within their window and weather condition exceeds ``max_deviations``."""
    z_score = F.try_divide(
        F.col("fuel_efficiency") - F.col("fuel_avg"), "fuel_stddev"
    ).alias("z_score")
    scored = fuel.with_window_stats(
        fuel.materialize_comparable(load_enriched_readings(spark, data_dir), "car_id")
    ).select(
        "message_id",
        "car_id",
        *fuel.GROUP_KEYS,
        "fuel_efficiency",
        "fuel_avg",
        "fuel_stddev",
        z_score,
    )
    return scored.where(F.abs("z_score") > max_deviations)


def fuel_means_beaten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many 10-second window means, past and future, each reading exceeds for its weather condition."""
    return fuel.means_beaten(load_enriched_readings(spark, data_dir))


def fuel_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fuel efficiency by minute, hour and day, per weather condition and overall (null condition).

    Readings are aggregated once, by minute. Coarser grains are computed by merging those moments.
    """
    minute_moments = (
        fuel.filter_comparable(load_enriched_readings(spark, data_dir))
        .groupBy(
            period_start("enqueued_at", MINUTE).alias("minute"), "weather_condition"
        )
        .agg(moments.of("fuel_efficiency").alias("moments"))
    )
    grouping_sets = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("minute", seconds).alias("period_start"),
            condition.alias("weather_condition"),
        )
        for grain, seconds in GRAINS.items()
        for condition in (F.col("weather_condition"), F.lit(None).cast("string"))
    ]
    group_keys = ["grain", "period_start", "weather_condition"]
    moments_col = F.col("moments")
    grouped = minute_moments.select(
        F.inline(F.array(*grouping_sets)), moments_col
    ).groupBy(*group_keys)
    return grouped.agg(moments.merge(moments_col).alias("moments")).select(
        *group_keys,
        moments_col["count"].alias("readings"),
        moments.mean(moments_col).alias("fuel_avg"),
        moments.stddev(moments_col).alias("fuel_stddev"),
        moments_col["min"].alias("fuel_min"),
        moments_col["max"].alias("fuel_max"),
    )


def worst_fuel_cars(
    spark: SparkSession, data_dir: str, top: int = 10, min_readings: int = 20
) -> DataFrame:
    """Return the ``top`` least efficient cars per day, relative to the daily mean for the weather they drove in."""
    car_weather_totals = materialize(
        fuel.filter_comparable(load_enriched_readings(spark, data_dir))
        .groupBy(
            utc_date("enqueued_at").alias("enqueue_date"), "weather_condition", "car_id"
        )
        .agg(F.count("*").alias("readings"), F.sum("fuel_efficiency").alias("fuel_sum"))
    )
    mean = F.sum("fuel_sum") / F.sum("readings")
    group_keys = ["enqueue_date", "weather_condition"]
    baseline_lookup = Lookup(
        car_weather_totals.groupBy(*group_keys).agg(mean.alias("expected")), group_keys
    )
    daily_car_stats = (
        baseline_lookup.join(car_weather_totals.dropna(subset="car_id"))
        .groupBy("enqueue_date", "car_id")
        .agg(
            F.sum("readings").alias("readings"),
            mean.alias("fuel_avg"),
            (F.sum(F.col("expected") * F.col("readings")) / F.sum("readings")).alias(
                "expected_avg"
            ),
        )
        .where(F.col("readings") >= min_readings)
    )
    efficiency_delta = F.round(F.col("fuel_avg") - F.col("expected_avg"), 6)
    # Spark applies the rank limit within each task before shuffling by date.
    rank = F.row_number().over(
        Window.partitionBy("enqueue_date").orderBy(efficiency_delta, "car_id")
    )
    ranked = daily_car_stats.select(
        "enqueue_date",
        rank.alias("rank_no"),
        "car_id",
        "readings",
        "fuel_avg",
        "expected_avg",
    )
    return ranked.where(F.col("rank_no") <= top)
