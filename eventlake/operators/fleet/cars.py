"""Per-car time series analysis: trips, low-pressure episodes, stuck sensors and leaks.

The operators take the output of ``telemetry.get_pressure_readings`` and ignore redeliveries. Unconfigured
devices all report as car ``'0'``, so no operator assumes that a car's readings fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.geo import distance_km, grid_index, parse_position
from eventlake.functions.time import DAY, HOUR
from eventlake.operators.fleet.alarms import PRESSURE_THRESHOLD, is_low_pressure
from eventlake.operators.fleet.telemetry import deduplicate_messages, with_position
from eventlake.operators.ordered import (
    SLICE_COLUMN,
    OrderedRows,
    next_value,
    prepare_ordered_rows,
    last_non_null,
    previous_non_null,
)

TRIP_GAP_SECONDS = 300
MAX_LEG_KM = 1.0
MAX_SPEED_KMH = 250.0


def build_car_timelines(readings: DataFrame, *columns: Column | str) -> OrderedRows:
    """Deduplicate each car's readings and order them by enqueue time and message id, keeping the pressure and ``columns``."""
    deduplicated = deduplicate_messages(
        readings, "car_id", "enqueued_at", "tire_pressure", *columns
    )
    return prepare_ordered_rows(deduplicated, ["car_id"], ["enqueued_at", "message_id"])


def low_pressure_episodes(
    readings: DataFrame, threshold: float = PRESSURE_THRESHOLD
) -> DataFrame:
    """Return one row per run of consecutive low-pressure readings, with its recovery time, if any."""
    is_low = is_low_pressure(threshold)
    # Gaps and islands: the readings of an episode share the same preceding normal reading.
    timelines = build_car_timelines(readings).scan(
        last_normal=last_non_null(F.when(~is_low, F.col("message_id"))),
        next_at=next_value(F.col("enqueued_at")),
    )
    episodes = timelines.rows.where(is_low).groupBy("car_id", "last_normal")
    return episodes.agg(
        F.min_by("message_id", F.struct("enqueued_at", "message_id")).alias(
            "first_message_id"
        ),
        F.min("enqueued_at").alias("started_at"),
        F.max("enqueued_at").alias("last_low_at"),
        F.when(F.count("next_at") == F.count("*"), F.max("next_at")).alias(
            "recovered_at"
        ),
        F.count("*").alias("readings"),
        F.min("tire_pressure").alias("min_pressure"),
    ).drop("last_normal")


def stuck_sensor_runs(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Return one row per run of at least ``min_readings`` consecutive readings with the same pressure and efficiency."""
    efficiency = F.coalesce("fuel_efficiency", F.lit(0).cast("float")).alias(
        "fuel_efficiency"
    )
    values = F.struct("tire_pressure", "fuel_efficiency")
    timelines = build_car_timelines(readings, efficiency).scan(
        before=previous_non_null(values), after=next_value(values)
    )
    equals_previous = F.col("before").eqNullSafe(values)
    if min_readings > 1:
        # Most readings differ from both neighbours, so filter them out before grouping.
        timelines = timelines.where(equals_previous | F.col("after").eqNullSafe(values))
    run_readings = (
        timelines.settled()
        .scan(
            first_message_id=last_non_null(
                F.when(~equals_previous, F.col("message_id"))
            )
        )
        .rows
    )
    runs = run_readings.groupBy("car_id", "first_message_id").agg(
        F.min("enqueued_at").alias("started_at"),
        F.max("enqueued_at").alias("ended_at"),
        F.count("*").alias("readings"),
        F.max("tire_pressure").alias("tire_pressure"),
        F.max("fuel_efficiency").alias("fuel_efficiency"),
    )
    return runs.where(F.col("readings") >= min_readings)


def threshold_backtest(readings: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Count the ``alarms``, ``episodes`` and affected ``cars`` that each threshold would have produced."""
    with_previous = (
        build_car_timelines(readings)
        .scan(before=previous_non_null(F.col("tire_pressure")))
        .rows
    )
    per_car_aggs, total_aggs = [], []
    for index, threshold in enumerate(thresholds):
        alarms_column = f"alarms_{index}"
        episodes_column = f"episodes_{index}"
        was_normal = F.col("before").isNull() | (
            F.col("before") >= F.lit(threshold).cast("float")
        )
        per_car_aggs.append(F.count_if(is_low_pressure(threshold)).alias(alarms_column))
        per_car_aggs.append(
            F.count_if(is_low_pressure(threshold) & was_normal).alias(episodes_column)
        )
        total_aggs.append(
            F.struct(
                F.lit(float(threshold)).alias("threshold"),
                F.zeroifnull(F.sum(alarms_column)).alias("alarms"),
                F.zeroifnull(F.sum(episodes_column)).alias("episodes"),
                F.count_if(F.col(alarms_column) > 0).alias("cars"),
            )
        )
    return (
        with_previous.groupBy("car_id")
        .agg(*per_car_aggs)
        .agg(F.array(*total_aggs).alias("totals"))
        .select(F.inline("totals"))
    )


def car_trips(
    readings: DataFrame,
    gap_seconds: int = TRIP_GAP_SECONDS,
    threshold: float = PRESSURE_THRESHOLD,
) -> DataFrame:
    """Sessionize readings into one row per trip, numbered from 1 per car. A gap over ``gap_seconds`` starts a new trip.

    Partial trips are built within each slice of a car, then merged across slices. They are separated by a gap
    or a slice boundary, so their number per car is bounded by the time span rather than the reading count.
    """
    timelines = build_car_timelines(
        readings, "fuel_efficiency", "latitude", "longitude"
    )
    position = parse_position(F.col("latitude"), F.col("longitude"))
    single_reading_trips = timelines.rows.withColumn("position", position).select(
        "car_id",
        SLICE_COLUMN,
        "message_id",
        F.col("enqueued_at").alias("started_at"),
        F.col("enqueued_at").alias("ended_at"),
        F.lit(1).alias("readings"),
        is_low_pressure(threshold).cast("int").alias("alarms"),
        F.col("fuel_efficiency").alias("fuel_sum"),
        F.col("fuel_efficiency").isNotNull().cast("int").alias("fuel_count"),
        F.col("tire_pressure").alias("pressure_sum"),
        F.col("position").alias("origin"),
        F.col("position").alias("destination"),
        F.lit(0.0).alias("distance_km"),
    )
    partial_trips = _merge_partial_trips(
        single_reading_trips,
        ["car_id", SLICE_COLUMN],
        ["started_at", "message_id"],
        gap_seconds,
    )
    return _merge_partial_trips(
        partial_trips, ["car_id"], [SLICE_COLUMN, "started_at"], gap_seconds
    ).select(
        "car_id",
        "trip_no",
        "started_at",
        "ended_at",
        "readings",
        "alarms",
        F.try_divide("fuel_sum", "fuel_count").alias("fuel_avg"),
        "distance_km",
        (F.col("pressure_sum") / F.col("readings")).alias("pressure_avg"),
    )


def _merge_partial_trips(
    partial_trips: DataFrame, keys: list[str], order_by: list[str], gap_seconds: int
) -> DataFrame:
    """Merge consecutive partial trips at most ``gap_seconds`` apart, adding the distance of the leg between them."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    gap = F.unix_seconds("started_at") - F.unix_seconds(F.lag("ended_at").over(window))
    numbered = partial_trips.withColumn(
        "is_start", F.coalesce(gap > gap_seconds, F.lit(True))
    ).withColumn(
        "trip_no",
        F.count_if("is_start")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int"),
    )
    position_fix = F.when(
        F.col("destination").isNotNull(), F.struct("trip_no", "destination")
    )
    last_fix = F.last(position_fix, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    leg_km = F.when(
        F.col("last_fix.trip_no") == F.col("trip_no"),
        distance_km(F.col("last_fix.destination"), F.col("origin")),
    )
    legs = numbered.withColumns(
        {"last_fix": last_fix, "turn": F.row_number().over(window)}
    ).withColumn("leg", leg_km)
    # Legs longer than MAX_LEG_KM are position sensor errors and don't count as distance driven.
    driven_km = F.when(F.col("leg") <= MAX_LEG_KM, F.col("leg")).otherwise(0.0)
    return legs.groupBy(*keys, "trip_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(
            F.sum(name).alias(name)
            for name in ("readings", "alarms", "fuel_sum", "fuel_count", "pressure_sum")
        ),
        F.min_by("origin", F.when(F.col("origin").isNotNull(), F.col("turn"))).alias(
            "origin"
        ),
        F.max_by(
            "destination", F.when(F.col("destination").isNotNull(), F.col("turn"))
        ).alias("destination"),
        F.sum(F.col("distance_km") + driven_km).alias("distance_km"),
    )


def position_jumps(
    readings: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Summarize each car with jumps: valid ``positions``, ``jumps``, their ``cell_changes`` and the longest jump.

    A jump is a move between consecutive positions that exceeds ``MAX_LEG_KM`` plus the distance
    possible at ``max_speed_kmh``.
    """
    position = F.struct("lat", "lon", "enqueued_at")
    previous = F.col("before")
    located_readings = with_position(readings).dropna(subset="position")
    with_previous = (
        build_car_timelines(located_readings, "position.lat", "position.lon")
        .scan(before=previous_non_null(position))
        .rows
    )
    elapsed_hours = (
        F.unix_seconds("enqueued_at") - F.unix_seconds(previous["enqueued_at"])
    ) / HOUR
    jump_km = F.when(
        F.col("km") > MAX_LEG_KM + max_speed_kmh * elapsed_hours, F.col("km")
    )
    cell_changed = F.greatest(
        *(
            grid_index(previous[axis]) != grid_index(F.col(axis))
            for axis in ("lat", "lon")
        )
    )
    return (
        with_previous.withColumn("km", distance_km(previous, position))
        .groupBy("car_id")
        .agg(
            F.count("*").alias("positions"),
            F.count(jump_km).alias("jumps"),
            F.count(F.when(cell_changed, jump_km)).alias("cell_changes"),
            F.max(jump_km).alias("longest_jump_km"),
        )
        .where(F.col("jumps") > 0)
    )


def leak_trends(
    readings: DataFrame,
    threshold: float = PRESSURE_THRESHOLD,
    min_span_seconds: int = HOUR,
) -> DataFrame:
    """Fit a least-squares pressure trend per car and estimate the days until it reaches the threshold."""
    epoch_seconds = F.col("enqueued_time")
    pressure = F.col("tire_pressure").cast("double")
    is_constant = F.min(pressure) == F.max(pressure)
    fits = (
        deduplicate_messages(readings, "car_id", "enqueued_time", "tire_pressure")
        .groupBy("car_id")
        .agg(
            F.count("*").alias("readings"),
            (F.max(epoch_seconds) - F.min(epoch_seconds)).alias("span"),
            F.when(is_constant, 0.0)
            .otherwise(F.regr_slope(pressure, epoch_seconds) * DAY)
            .alias("slope_per_day"),
            F.avg(pressure).alias("mean_pressure"),
            ((F.max(epoch_seconds) - F.avg(epoch_seconds)) / DAY).alias(
                "days_past_mean"
            ),
        )
    )
    slope = F.col("slope_per_day")
    fitted = F.col("mean_pressure") + slope * F.col("days_past_mean")
    days_to_alarm = F.when(fitted <= threshold, 0.0).when(
        slope < 0, (threshold - fitted) / slope
    )
    return fits.where(F.col("span") >= min_span_seconds).select(
        "car_id",
        "readings",
        slope,
        fitted.alias("fitted_pressure"),
        days_to_alarm.alias("days_to_alarm"),
    )
