"""Replay the fleet job's quarantined messages and publish any recovered alarms and readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.columns import compute_once
from eventlake.operators.fleet import alarms, repair, telemetry
from eventlake.operators.fleet.alarms import ALARMS, ENRICHED, REJECTS
from eventlake.operators.fleet.weather import has_weather
from eventlake.plans.fleet.alarm_job import load_weather_history
from eventlake.session import materialize, new_work_dir
from eventlake.sources.snapshots import SnapshotTable
from eventlake.sources.tables import read_table, scan_table
from eventlake.sources.topics import TopicLog

# ``reason`` is the original rejection reason; ``outcome`` is the result of the latest replay.
QUARANTINE_SCHEMA = "message_id bigint, enqueued_time bigint, body binary, reason string, outcome string"
# Topic with one record per message per replay.
REPLAYS_TOPIC = "replays"
REPLAY_SCHEMA = (
    "message_id bigint, reason string, outcome string, car_id string, new_alarm boolean, observation_id bigint, "
    "weather_condition string, distance_km double"
)


def build_replay_messages(
    quarantined: DataFrame, observations: DataFrame, threshold: float
) -> DataFrame:
    """Build the output by ``topic``: one ``replays`` record per message, plus any recovered alarms and readings.

    Only a previously unparseable body can raise a new alarm. Other messages raised theirs when first processed.
    """
    renamed = quarantined.withColumnsRenamed({"body": "original", "outcome": "earlier"})
    decoded = telemetry.decode_telemetry(
        compute_once(renamed, "body", repair.repair_body(F.col("original")))
    )
    readings_with_position = materialize(telemetry.with_position(decoded).drop("body"))
    outcome = (
        F.when(F.col("error").isNotNull(), "bad_body")
        .when(F.col("position").isNull(), "no_position")
        .when(has_weather(), "recovered")
        .otherwise("no_weather")
    )
    is_new_alarm = F.coalesce(
        (F.col("earlier") == "bad_body") & alarms.is_low_pressure(threshold),
        F.lit(False),
    )
    classified = readings_with_position.join(
        repair.find_nearest_reports(readings_with_position, observations),
        "message_id",
        "left",
    ).withColumns(
        {
            "outcome": outcome,
            "new_alarm": is_new_alarm,
            "alarm_type": F.when(is_new_alarm, alarms.LOW_PRESSURE),
        }
    )

    topic = F.col("topic")
    topics = F.array(
        F.lit(REPLAYS_TOPIC),
        F.when(is_new_alarm, ALARMS),
        F.when(has_weather(), ENRICHED),
    )
    payload = F.when(topic == ALARMS, alarms.alarm_json())
    payload = payload.when(
        topic == ENRICHED, telemetry.message_text(telemetry.ENRICHED_FIELDS)
    )
    routed = classified.withColumn("topic", F.explode(F.array_compact(topics)))
    return routed.withColumn(
        "body", F.coalesce(payload.cast("binary"), "original")
    ).drop("original", "earlier")


def run_quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_folder: str | None = None,
    threshold: float = alarms.PRESSURE_THRESHOLD,
) -> DataFrame:
    """Append new rejects to the ``quarantine`` table, replay all its messages, and return each message's outcome.

    Rejects come from the routing run in ``run_folder`` if given, otherwise from routing the stored telemetry. New
    alarms and recovered readings go to topics under ``output_dir``. Each batch is published before the quarantine is
    updated, and a batch interrupted between those steps is completed first, so nothing is lost or published twice.
    """
    quarantine = SnapshotTable(spark, f"{output_dir}/quarantine")
    topic_log = TopicLog(spark, output_dir)

    def retain_unrecovered(batch_name: str) -> None:
        quarantine.replace(
            topic_log.read_batches(
                REPLAYS_TOPIC, QUARANTINE_SCHEMA, [batch_name]
            ).where("outcome != 'recovered'")
        )

    if topic_log.finish_batch(interrupted_batch := f"replay-{quarantine.version()}"):
        retain_unrecovered(interrupted_batch)

    if run_folder:
        rejects = TopicLog(spark, run_folder).read(REJECTS, alarms.ROUTED_SCHEMA)
    else:
        classified = alarms.decode_and_enrich(
            read_table(spark, data_dir, "fleet_messages"),
            load_weather_history(spark, data_dir),
        )
        rejects = classified.where(~has_weather()).withColumnRenamed(
            "outcome", "reason"
        )
    seen_ids = topic_log.read(REPLAYS_TOPIC, "message_id bigint")
    seen_ids = (
        seen_ids.union(quarantine.read().select("message_id"))
        if quarantine.exists()
        else seen_ids
    )
    quarantine_records = rejects.select(
        "message_id",
        "enqueued_time",
        "body",
        "reason",
        F.col("reason").alias("outcome"),
    )
    quarantine.append(
        quarantine_records.dropDuplicates(["message_id"]).join(
            seen_ids, "message_id", "left_anti"
        )
    )

    batch_name = f"replay-{quarantine.version()}"
    observations = scan_table(spark, data_dir, "weather_observations")
    topic_log.publish(
        build_replay_messages(quarantine.read(), observations, threshold), batch_name
    )
    retain_unrecovered(batch_name)
    return topic_log.read_batches(REPLAYS_TOPIC, REPLAY_SCHEMA, [batch_name])


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected message's outcome after repairing its field types and looking up weather within 100 km."""
    return run_quarantine_replay(
        spark, data_dir, new_work_dir(spark, "quarantine-replay")
    )
