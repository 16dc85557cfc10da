"""Per-car and per-driver reports, and alarm breakdowns by location and weather."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.fleet import cars, drivers, fuel, telemetry, weather
from eventlake.operators.fleet.alarms import is_low_pressure
from eventlake.operators.grid import connected_tiles
from eventlake.operators.lookup import Lookup
from eventlake.plans.fleet.alarm_job import load_readings_with_weather
from eventlake.session import materialize
from eventlake.sources.tables import read_table, scan_table

SWEEP_THRESHOLDS = tuple(quarters / 4 for quarters in range(4, 13))


def load_pressure_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings that have a car id and a tire pressure, including redeliveries."""
    return telemetry.get_pressure_readings(
        read_table(spark, data_dir, "fleet_messages")
    )


def low_pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group per-reading alarms into episodes, each with a start and recovery time."""
    return cars.low_pressure_episodes(load_pressure_readings(spark, data_dir))


def car_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each car's readings into trips at gaps over five minutes, with distance, efficiency and alarms."""
    return cars.car_trips(load_pressure_readings(spark, data_dir)).drop("pressure_avg")


def tire_leak_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pressure trend of each car observed for at least an hour, to detect slow leaks before an alarm."""
    return cars.leak_trends(load_pressure_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more identical readings. These indicate stuck sensors, which mask alarms and bias means."""
    return cars.stuck_sensor_runs(load_pressure_readings(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cars with implausibly large position jumps, and count how often a jump changes their weather cell."""
    readings = telemetry.well_formed(read_table(spark, data_dir, "fleet_messages"))
    return cars.position_jumps(readings.where(F.col("car_id") != ""))


def pressure_threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Backtest each pressure threshold (1 to 3 by default), counting alarms, episodes and affected cars."""
    return cars.threshold_backtest(load_pressure_readings(spark, data_dir), thresholds)


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each driver's pressure alarms and how often they were less efficient than others in the same weather."""
    readings = materialize(
        telemetry.deduplicate_messages(
            load_readings_with_weather(spark, data_dir),
            "car_id",
            "enqueued_at",
            "weather_condition",
            "fuel_efficiency",
            is_low_pressure().alias("is_low"),
        )
    )
    flagged_readings = fuel.with_window_stats(readings).select(
        "car_id",
        "enqueued_at",
        "is_low",
        fuel.deviates_from_mean("below").alias("is_thirsty"),
    )
    driver_car_counts = (
        drivers.enrich_driver(
            flagged_readings, scan_table(spark, data_dir, "driver_assignments")
        )
        .groupBy("driver_id", "car_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if("is_low").alias("pressure_alarms"),
            F.count("is_thirsty").alias("compared"),
            F.count_if("is_thirsty").alias("fuel_alarms"),
        )
    )
    return driver_car_counts.groupBy("driver_id").agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("cars"),
        *(
            F.sum(name).alias(name)
            for name in ("pressure_alarms", "compared", "fuel_alarms")
        ),
        F.try_divide(F.sum("fuel_alarms"), F.sum("compared")).alias("fuel_alarm_share"),
    )


def alarm_rate_by_weather(
    spark: SparkSession, data_dir: str, band_degrees: int = 5
) -> DataFrame:
    """Compute the low-pressure alarm rate by weather condition and temperature band. Nulls mark subtotals."""
    readings = telemetry.deduplicate_messages(
        load_readings_with_weather(spark, data_dir).where(weather.has_weather()),
        "weather_condition",
        (F.floor(F.col("temperature") / band_degrees) * band_degrees)
        .try_cast("int")
        .alias("temperature_band"),
        F.when(is_low_pressure(), F.col("car_id")).alias("alarmed_car"),
    )
    # Pre-aggregate per car, because the cube expands every input row into four.
    counts = readings.groupBy(
        "weather_condition", "temperature_band", "alarmed_car"
    ).agg(F.count("*").alias("readings"), F.count("alarmed_car").alias("alarms"))
    return counts.cube("weather_condition", "temperature_band").agg(
        F.sum("readings").alias("readings"),
        F.sum("alarms").alias("alarms"),
        F.count_distinct(F.nullif("alarmed_car", F.lit(""))).alias("alarmed_cars"),
        (F.sum("alarms") / F.sum("readings")).alias("alarm_share"),
    )


def alarm_zones(
    spark: SparkSession, data_dir: str, tiles_per_degree: int = 64
) -> DataFrame:
    """Group adjacent map tiles with low-pressure alarms into zones to show where alarms cluster."""
    readings = telemetry.well_formed(
        read_table(spark, data_dir, "fleet_messages"), missing="null"
    )
    alarms_with_position = telemetry.with_position(
        readings.where(is_low_pressure()), tiles_per_degree
    ).dropna(subset="cell_lat")
    tiles = (
        telemetry.deduplicate_messages(
            alarms_with_position,
            F.col("cell_lat").alias("tile_lat"),
            F.col("cell_lon").alias("tile_lon"),
        )
        .groupBy("tile_lat", "tile_lon")
        .agg(F.count("*").alias("alarms"))
    )
    min_tile_lat = -90 * tiles_per_degree
    min_tile_lon = -180 * tiles_per_degree
    grid = tiles.withColumns(
        {"y": F.col("tile_lat") - min_tile_lat, "x": F.col("tile_lon") - min_tile_lon}
    )
    tiles_with_zone = materialize(
        connected_tiles(grid, size=360 * tiles_per_degree + 1).select(
            *tiles.columns,
            (F.col("root_y") + min_tile_lat).alias("zone_lat"),
            (F.col("root_x") + min_tile_lon).alias("zone_lon"),
        )
    )
    zone_keys = ["zone_lat", "zone_lon"]
    zone_totals = tiles_with_zone.groupBy(*zone_keys).agg(
        F.count("*").alias("zone_tiles"), F.sum("alarms").alias("zone_alarms")
    )
    return Lookup(zone_totals, zone_keys).join(tiles_with_zone)
