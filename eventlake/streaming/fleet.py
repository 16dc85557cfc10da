"""Streaming fleet job: the first stage routes raw telemetry to topics, and the second raises fuel alarms."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.fleet import alarms, telemetry
from eventlake.operators.fleet.alarms import ALARMS, ENRICHED, REJECTS, ROUTED_SCHEMA
from eventlake.operators.fleet.fuel import WINDOW_SECONDS
from eventlake.operators.fleet.weather import WeatherHistory
from eventlake.plans.fleet.alarm_job import load_weather_history
from eventlake.sources.messages import Endpoint, write_messages
from eventlake.sources.tables import table_bytes
from eventlake.sources.topics import TopicLog
from eventlake.streaming.fuel import stream_fuel_outliers, with_watermark
from eventlake.streaming.redeliveries import REDELIVERY_SECONDS, drop_redeliveries
from eventlake.streaming.runtime import BatchHandler, RunningJob, StreamRun

MESSAGE_SCHEMA = "message_id bigint, enqueued_time bigint, body binary"


def _make_router(
    spark: SparkSession, data_dir: str, topic_log: TopicLog, threshold: float
) -> BatchHandler:
    """Return a handler that routes and publishes a batch. Weather reports expire, so it reloads them as the table grows."""

    @functools.lru_cache(maxsize=1)
    def get_cached_weather(table_size: int) -> WeatherHistory:
        return load_weather_history(spark, data_dir)

    def publish_batch(messages: DataFrame, batch_name: str) -> None:
        weather = get_cached_weather(
            table_bytes(spark, data_dir, "weather_observations")
        )
        topic_log.publish(
            alarms.route_telemetry(messages, weather, threshold), batch_name
        )

    return publish_batch


def _stream_raw_messages(
    spark: SparkSession, data_dir: str, run: StreamRun
) -> DataFrame:
    return run.read(spark, data_dir, "fleet_messages").select(
        "message_id", "enqueued_time", "body"
    )


def start_sensor_routing(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun,
    threshold: float = alarms.PRESSURE_THRESHOLD,
) -> RunningJob:
    """Route every delivery to the ``alarms``, ``enriched`` and ``rejects`` topics in the run's folder."""
    topic_log = TopicLog(spark, run.folder)
    routing_query = run.for_each_batch(
        _stream_raw_messages(spark, data_dir, run),
        _make_router(spark, data_dir, topic_log, threshold),
    )

    def read_route(topic: str, route: str) -> DataFrame:
        return topic_log.read(topic, ROUTED_SCHEMA).select(
            "message_id",
            F.lit(route).alias("route"),
            F.coalesce("alarm_type", "reason").alias("detail"),
            "car_id",
            "tire_pressure",
            "fuel_efficiency",
            *telemetry.WEATHER_FIELDS.values(),
        )

    def read_routes() -> DataFrame:
        return (
            read_route(ALARMS, "alarm")
            .union(read_route(ENRICHED, "enriched"))
            .union(read_route(REJECTS, "reject"))
        )

    return RunningJob(run, (routing_query,), read_routes)


def sensor_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw message's routes: enriched with weather or rejected, plus any alarm it raised."""
    return start_sensor_routing(
        spark, data_dir, StreamRun.backlog(spark, "sensor-routing")
    ).finish()


def start_fleet_alarms(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun,
    threshold: float = alarms.PRESSURE_THRESHOLD,
    window_seconds: int = WINDOW_SECONDS,
) -> RunningJob:
    """Start the routing and fuel stages. Each has its own checkpoint, and both publish to the ``alarms`` topic.

    A message's first delivery is always routed, however late. If its fuel window has already closed, only the fuel
    stage drops it, and the drop is recorded in the run's ``late_rows``.
    """
    topic_log = TopicLog(spark, run.folder)
    messages = drop_redeliveries(
        _stream_raw_messages(spark, data_dir, run), ["message_id"], REDELIVERY_SECONDS
    )

    def read_alarms() -> DataFrame:
        published = telemetry.decode_envelope(
            topic_log.read(ALARMS, f"{ROUTED_SCHEMA}, fuel_avg double")
        )
        fuel_measurement = F.when(
            F.col("alarm_type") == alarms.LOW_FUEL, F.col("fuel_efficiency")
        )
        return published.withColumn(
            "measured", F.coalesce(fuel_measurement, "tire_pressure")
        ).select(
            "message_id", "alarm_type", "car_id", "enqueued_at", "measured", "fuel_avg"
        )

    def publish_fuel_alarms(outliers: DataFrame, batch_name: str) -> None:
        alarm_messages = telemetry.encode_messages(
            outliers.withColumn("alarm_type", F.lit(alarms.LOW_FUEL)),
            alarms.alarm_json(),
        )
        columns = [
            "message_id",
            "enqueued_time",
            "body",
            "alarm_type",
            "car_id",
            "fuel_efficiency",
            "fuel_avg",
        ]
        topic_log.publish(
            alarm_messages.select(F.lit(ALARMS).alias("topic"), *columns), batch_name
        )

    def start_fuel_stage() -> RunningJob:
        readings = telemetry.decode_telemetry(
            with_watermark(topic_log.stream(ENRICHED, MESSAGE_SCHEMA)),
            with_weather=True,
        )
        query = stream_fuel_outliers(
            readings,
            run,
            publish_fuel_alarms,
            window_seconds,
            "below",
            ["car_id"],
            "fuel",
        )
        return RunningJob(run, (query,), read_alarms)

    routing_query = run.for_each_batch(
        messages, _make_router(spark, data_dir, topic_log, threshold), "routing"
    )
    return run.chain(routing_query, start_fuel_stage)


def fleet_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pressure and fuel alarms from the two-stage streaming job, with redeliveries deduplicated."""
    return start_fleet_alarms(
        spark, data_dir, StreamRun.backlog(spark, "fleet-alarms")
    ).finish()


def forward_topic(
    topic_log: TopicLog, topic: str, target: Endpoint, run: StreamRun
) -> RunningJob:
    """Forward a topic's messages to ``target``. Delivery is at-least-once for brokers and exactly-once for files."""
    messages = topic_log.stream(topic, MESSAGE_SCHEMA)
    query = run.start(
        messages.sparkSession, write_messages(messages, target), f"forward-{topic}"
    )
    return RunningJob(run, (query,), lambda: topic_log.read(topic, MESSAGE_SCHEMA))


def start_forwarding(
    spark: SparkSession,
    run_folder: str,
    run: StreamRun,
    servers: str,
    topic: str = ALARMS,
) -> RunningJob:
    """Forward a topic from a fleet run's folder to the Kafka topic of the same name on ``servers``."""
    return forward_topic(
        TopicLog(spark, run_folder), topic, Endpoint.kafka_sink(servers, topic), run
    )
