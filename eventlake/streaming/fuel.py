"""Windowed fuel efficiency statistics and outlier detection on the enriched stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.numbers import hash_bucket
from eventlake.functions.time import DAY
from eventlake.operators.fleet import fuel, telemetry
from eventlake.operators.lookup import Lookup
from eventlake.sources.files import Folder
from eventlake.sources.topics import publish_files
from eventlake.streaming.bundles import (
    bundle_messages,
    explode_salts,
    foreach_closed_bundles,
)
from eventlake.streaming.runtime import (
    LATENESS_SECONDS,
    MAX_FILES_PER_BATCH,
    BatchHandler,
    RunningJob,
    StreamRun,
)

# Weather conditions have low cardinality, so salting spreads each one's readings over this many join keys.
# The value must not change for the lifetime of a checkpoint.
NUM_SALTS = 512

_OUTLIER_COLUMNS = (
    "weather_condition",
    "enqueued_at",
    *telemetry.SENSOR_FIELDS.values(),
    "fuel_avg",
)


def with_watermark(
    messages: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Set the watermark on the envelope timestamp, so that messages with a malformed body also advance it."""
    return telemetry.decode_envelope(messages).withWatermark(
        "enqueued_at", f"{lateness_seconds} seconds"
    )


def _window_keys(window_seconds: int) -> list[Column | str]:
    return [F.window("enqueued_at", f"{window_seconds} seconds"), "weather_condition"]


def stream_fuel_stats(
    readings: DataFrame, window_seconds: int = fuel.WINDOW_SECONDS
) -> DataFrame:
    """Aggregate watermarked readings per window and weather condition, emitting once as each window closes."""
    stats = readings.groupBy(*_window_keys(window_seconds)).agg(*fuel.stats_columns())
    return stats.select(F.col("window.start").alias("window_start"), *stats.columns[1:])


def stream_fuel_outliers(
    readings: DataFrame,
    run: StreamRun,
    batch_handler: BatchHandler,
    window_seconds: int = fuel.WINDOW_SECONDS,
    direction: str = "above",
    extra_columns: Sequence[str] = ("car_id", "latitude", "longitude", "tire_pressure"),
    stage: str = "main",
) -> StreamingQuery:
    """As each window closes, call ``batch_handler`` with the watermarked readings that deviate from its ``fuel_avg``.

    Readings must have unique ids. They are read once and buffered in bundles along with their ``extra_columns``.
    """

    def detect_outliers(closed_bundles: DataFrame, batch_name: str) -> None:
        keys = ["window", "weather_condition"]
        efficiencies = closed_bundles.select(
            *keys, F.explode("members.fuel_efficiency").alias("efficiency")
        )
        means = Lookup(
            efficiencies.groupBy(*keys).agg(F.avg("efficiency").alias("fuel_avg")), keys
        )
        with_mean = means.join(closed_bundles).select(
            "weather_condition", "fuel_avg", F.inline("members")
        )
        batch_handler(
            telemetry.decode_envelope(
                with_mean.where(fuel.deviates_from_mean(direction))
            ),
            batch_name,
        )

    columns = ["enqueued_time", "fuel_efficiency", *extra_columns]
    bundles = bundle_messages(
        fuel.filter_comparable(readings), _window_keys(window_seconds), columns
    )
    return foreach_closed_bundles(
        bundles.withColumn("window", F.col("window.start")), run, detect_outliers, stage
    )


def stream_exceeded_means(readings: DataFrame, window_seconds: int) -> DataFrame:
    """Join each watermarked reading to every closed-window mean it exceeds for the same weather condition.

    The join has no time constraint, so its state is unbounded. Use it for replays, and with long windows.
    """
    comparable = fuel.filter_comparable(readings)
    means = stream_fuel_stats(comparable, window_seconds).select(
        *fuel.GROUP_KEYS, "fuel_avg", explode_salts(NUM_SALTS).alias("salt")
    )
    salted = comparable.withColumn("salt", hash_bucket(NUM_SALTS, "message_id")).drop(
        "enqueued_at"
    )
    pairs = salted.join(means, ["weather_condition", "salt"]).where(
        fuel.deviates_from_mean("above")
    )
    return telemetry.decode_envelope(pairs.drop("salt"))


def _stream_enriched_readings(
    spark: SparkSession, data_dir: str, run: StreamRun
) -> DataFrame:
    return telemetry.parse_readings(
        with_watermark(run.read_timed(spark, data_dir, "enriched_messages"))
    )


def start_fuel_stats(spark: SparkSession, data_dir: str, run: StreamRun) -> RunningJob:
    """Append each closed window's statistics to Parquet."""
    return run.write_parquet(
        stream_fuel_stats(_stream_enriched_readings(spark, data_dir, run))
    )


def fuel_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation per weather condition for each closed 10-second window."""
    return start_fuel_stats(
        spark, data_dir, StreamRun.backlog(spark, "fuel-stats")
    ).finish()


def write_fuel_outliers(
    messages: DataFrame, run: StreamRun, max_files: int = MAX_FILES_PER_BATCH
) -> RunningJob:
    """Run the fuel job on any stream of enriched messages, such as ``read_messages`` from a broker."""

    def write_batch(outliers: DataFrame, batch_name: str) -> None:
        publish_files(
            outliers.select(*columns).repartition(max_files),
            run.folder,
            "json",
            batch_name,
        )

    spark = messages.sparkSession
    columns = ["message_id", *_OUTLIER_COLUMNS]
    readings = telemetry.parse_readings(with_watermark(messages))
    schema = (
        readings.withColumn("fuel_avg", F.lit(None).cast("double"))
        .select(*columns)
        .schema.toDDL()
    )
    Folder(spark, run.folder).make("")
    query = stream_fuel_outliers(readings, run, write_batch)
    return RunningJob(run, (query,), lambda: spark.read.json(run.folder, schema))


def start_fuel_outliers(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun,
    max_files: int = MAX_FILES_PER_BATCH,
) -> RunningJob:
    """Append the readings that exceed their window's mean to the run's folder as JSON."""
    return write_fuel_outliers(
        run.read_timed(spark, data_dir, "enriched_messages"), run, max_files
    )


def fuel_outlier_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings above the mean for their 10-second window and weather condition, for all closed windows."""
    return start_fuel_outliers(
        spark, data_dir, StreamRun.backlog(spark, "fuel-outliers")
    ).finish()


def start_fuel_above_means(
    spark: SparkSession, data_dir: str, run: StreamRun, window_seconds: int = DAY
) -> RunningJob:
    """Append each reading, paired with every mean it exceeds, to the run's folder as JSON."""
    pairs = stream_exceeded_means(
        _stream_enriched_readings(spark, data_dir, run), window_seconds
    )
    return run.write_json(
        pairs.select("message_id", "window_start", *_OUTLIER_COLUMNS), max_files=None
    )


def fuel_above_means_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each reading with every daily mean it exceeds for its weather condition, including earlier and later days."""
    return start_fuel_above_means(
        spark, data_dir, StreamRun.backlog(spark, "fuel-above-means")
    ).finish()
