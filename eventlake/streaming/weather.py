"""Enrich streaming telemetry with a stream of weather observations.

A reading's latest observation is known only once both streams have advanced past it. A watermarked join would have
to replicate every observation for each time bucket in its two-hour validity, causing high latency or large state.
Instead, each micro-batch runs a batch as-of join for the readings that are ready, and carries pending readings and
recent observations over to the next one through a topic that is committed together with the matches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.functions.time import DAY, HOUR
from eventlake.operators.fleet import telemetry, weather
from eventlake.session import materialize, create_small_dataframe
from eventlake.sources.topics import TopicLog
from eventlake.streaming.redeliveries import REDELIVERY_SECONDS, drop_redeliveries
from eventlake.streaming.runtime import LATENESS_SECONDS, RunningJob, StreamRun

MATCHES, OVERDUE = "matches", "overdue"
MATCH_SCHEMA = (
    "message_id bigint, car_id string, observation_id bigint, observed_at timestamp, temperature int, "
    "weather_condition string"
)

_HANDOVER = "handover"
_MIN_EPOCH_SECONDS = -(1 << 62)


def stream_weather_join(
    readings: DataFrame,
    observations: DataFrame,
    run: StreamRun,
    max_age_seconds: int = weather.MAX_AGE_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
    report_interval_seconds: int = HOUR,
    retention_seconds: int = DAY,
) -> RunningJob:
    """Publish each distinct reading to ``matches`` with its cell's latest observation under ``max_age_seconds`` old.

    A reading is finalized once telemetry event time is ``lateness_seconds`` past it, unless observations lag by more
    than ``report_interval_seconds``. A backlog run also publishes matches that the watermark has not yet reached.
    Observations are evicted once only readings more than ``retention_seconds`` behind the watermark could match
    them. If such a reading has no match, it is routed to the ``overdue`` topic rather than silently dropped.
    """
    log = TopicLog(readings.sparkSession, run.folder)
    located_df = telemetry.with_position(readings).dropna(subset="position")
    projected_df = located_df.select(
        "message_id", "car_id", "enqueued_at", "latitude", "longitude"
    )
    deduped_df = drop_redeliveries(projected_df, ["message_id"], REDELIVERY_SECONDS)
    stream_df = deduped_df.select(
        F.struct("*").alias("reading"), F.unix_seconds("enqueued_at").alias("second")
    ).unionByName(
        observations.select(
            F.struct("*").alias("observation"),
            F.unix_seconds("observed_at").alias("second"),
        ),
        allowMissingColumns=True,
    )
    is_reading = F.col("reading").isNotNull()
    event_time = F.col("second")
    max_times = [
        F.max(F.when(cond, event_time))
        for cond in (F.col("observation").isNull(), F.col("observation").isNotNull())
    ]

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        stage, _, batch_id = batch_name.rpartition("-")
        previous_state = log.read_batches(
            _HANDOVER, stream_df.schema.toDDL(), [f"{stage}-{int(batch_id) - 1}"]
        )
        input_df = materialize(batch_df.union(previous_state))
        max_reading_time, max_observation_time = (
            _MIN_EPOCH_SECONDS if ts is None else ts
            for ts in input_df.agg(*max_times).first()
        )
        watermark = (
            min(max_reading_time, max_observation_time + report_interval_seconds)
            - lateness_seconds
        )

        history = weather.WeatherHistory(
            input_df.select("observation.*"), max_age_seconds=max_age_seconds
        )
        joined_df = weather.enrich_weather(
            input_df.where(is_reading).select("*", "reading.*"), history
        )
        is_final = (event_time <= watermark) | (
            weather.has_weather() & F.lit(not run.interval)
        )
        topic = (
            F.when(~is_final, _HANDOVER)
            .when(weather.has_weather(), MATCHES)
            .when(event_time < watermark - retention_seconds, OVERDUE)
        )
        # Matches have their own output columns. Only pending and overdue readings need the full input record.
        payload_cols = [
            F.when(topic != MATCHES, F.col(column)).alias(column)
            for column in stream_df.columns
        ]
        results = joined_df.select(
            topic.alias("topic"), *payload_cols, *StructType.fromDDL(MATCH_SCHEMA).names
        )
        recent_observations = input_df.where(
            F.col("observation").isNotNull()
            & (event_time >= watermark - retention_seconds - max_age_seconds)
        )
        # A marker row with only ``second`` set carries the maximum telemetry event time to the next batch.
        marker_df = create_small_dataframe(
            input_df.sparkSession, [(max_reading_time,)], "second bigint"
        )
        next_state = recent_observations.unionByName(
            marker_df, allowMissingColumns=True
        ).withColumn("topic", F.lit(_HANDOVER))
        log.publish(
            results.dropna(subset="topic").unionByName(
                next_state, allowMissingColumns=True
            ),
            batch_name,
        )

    return RunningJob(
        run,
        (run.for_each_batch(stream_df, process_batch),),
        lambda: log.read(MATCHES, MATCH_SCHEMA),
    )


def start_weather_join(
    spark: SparkSession, data_dir: str, run: StreamRun, **settings
) -> RunningJob:
    """Start a job that publishes weather-enriched readings. ``settings`` are passed to ``stream_weather_join``."""
    readings = telemetry.well_formed(run.read_timed(spark, data_dir, "fleet_messages"))
    return stream_weather_join(
        readings,
        run.read_timed(spark, data_dir, "weather_observations"),
        run,
        **settings,
    )


def weather_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that have weather, using a stream-stream join equivalent to the batch enrichment."""
    return start_weather_join(
        spark, data_dir, StreamRun.backlog(spark, "weather-join")
    ).finish()
