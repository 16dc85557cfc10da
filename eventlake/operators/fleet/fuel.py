"""Fuel efficiency compared with the mean for the same time window and weather condition.

The weather condition has low cardinality, so a group can be very large. Statistics are therefore aggregated
and joined back, rather than computed with a window function over the group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.numbers import sample_stddev
from eventlake.functions.time import period_start
from eventlake.operators.lookup import Lookup
from eventlake.operators.ordered import prepare_ordered_rows, running_count, running_max
from eventlake.session import materialize

WINDOW_SECONDS = 10
GROUP_KEYS = ("window_start", "weather_condition")


def filter_comparable(readings: DataFrame) -> DataFrame:
    """Keep readings whose weather condition and fuel efficiency are both non-null."""
    return readings.where(
        F.col("weather_condition").isNotNull() & F.col("fuel_efficiency").isNotNull()
    )


def materialize_comparable(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize the comparable readings with only the columns required for comparison, plus ``extra_columns``."""
    required_columns = (
        "message_id",
        "enqueued_at",
        "weather_condition",
        "fuel_efficiency",
    )
    return materialize(
        filter_comparable(readings).select(*required_columns, *extra_columns)
    )


def with_window(
    readings: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    time_column: str = "enqueued_at",
) -> DataFrame:
    """Add ``window_start``, the start of the reading's epoch-aligned tumbling window."""
    return readings.withColumn(
        "window_start", period_start(time_column, window_seconds)
    )


def stats_columns() -> list[Column]:
    """Return the aggregate expressions for ``readings``, ``fuel_avg`` and ``fuel_stddev``."""
    return [
        F.count("*").alias("readings"),
        F.avg("fuel_efficiency").alias("fuel_avg"),
        sample_stddev("fuel_efficiency").alias("fuel_stddev"),
    ]


def fuel_stats(readings: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Compute count, mean and sample standard deviation per window and condition, including the null condition."""
    return (
        with_window(readings, window_seconds).groupBy(*GROUP_KEYS).agg(*stats_columns())
    )


def with_window_stats(
    readings: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    time_column: str = "enqueued_at",
) -> DataFrame:
    """Add ``window_start`` and the ``fuel_avg`` and ``fuel_stddev`` for the reading's window and condition.

    Both statistics are null if the condition is null. The input is scanned twice, so materialize parsed readings first.
    """
    windowed = with_window(readings, window_seconds, time_column)
    stats = (
        filter_comparable(windowed)
        .groupBy(*GROUP_KEYS)
        .agg(*stats_columns())
        .drop("readings")
    )
    return Lookup(stats, GROUP_KEYS).join(windowed, "left")


def deviates_from_mean(direction: str) -> Column:
    """Return whether the efficiency differs from ``fuel_avg`` in ``direction``: ``'above'``, ``'below'`` or ``'either'``."""
    efficiency = F.col("fuel_efficiency")
    mean = F.col("fuel_avg")
    predicates = {
        "above": efficiency > mean,
        "below": efficiency < mean,
        "either": efficiency != mean,
    }
    if direction not in predicates:
        raise ValueError(
            f"direction must be one of {sorted(predicates)}, got {direction!r}"
        )
    return predicates[direction]


def filter_fuel_outliers(
    readings: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    direction: str = "above",
    time_column: str = "enqueued_at",
) -> DataFrame:
    """Keep readings that deviate in ``direction`` from the mean for their window and condition."""
    return with_window_stats(readings, window_seconds, time_column).where(
        deviates_from_mean(direction)
    )


def means_beaten(
    readings: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count the window means, past and future, that each reading strictly exceeds within its weather condition.

    Joining readings to means would scale with the product of their row counts. A running count over their
    sorted union per condition gives the same result. Readings that exceed no mean are dropped.
    """
    comparable = materialize_comparable(readings)
    means = fuel_stats(comparable, window_seconds).select(
        "weather_condition", "fuel_avg"
    )
    totals = means.groupBy("weather_condition").agg(F.count("*").alias("means_total"))
    # On ties, means sort after readings, so an equal mean isn't counted as exceeded.
    merged = (
        comparable.drop("enqueued_at")
        .unionByName(means, allowMissingColumns=True)
        .withColumns(
            {
                "level": F.coalesce("fuel_avg", "fuel_efficiency"),
                "is_mean": F.col("fuel_avg").isNotNull(),
                "message_id": F.zeroifnull("message_id"),
            }
        )
    )
    ranked = prepare_ordered_rows(
        merged, ["weather_condition"], ["level", "is_mean", "message_id"]
    ).scan(
        means_beaten=running_count(F.col("fuel_avg")),
        highest_mean_beaten=running_max(F.col("fuel_avg")),
    )
    exceeding_readings = ranked.rows.where(
        ~F.col("is_mean") & (F.col("means_beaten") > 0)
    )
    return (
        Lookup(totals, ["weather_condition"])
        .join(exceeding_readings)
        .select(
            "message_id",
            "weather_condition",
            "fuel_efficiency",
            "means_beaten",
            "means_total",
            "highest_mean_beaten",
        )
    )


def join_exceeded_means(readings: DataFrame, stats: DataFrame) -> DataFrame:
    """Join each reading to every mean it exceeds for the same weather condition, across all windows.

    The output grows as readings times windows, so use long windows, or ``means_beaten`` for counts only.
    """
    means = Lookup(stats.select(*GROUP_KEYS, "fuel_avg"), ["weather_condition"])
    return means.join(readings, where=deviates_from_mean("above"))
