"""Streaming jobs that process object-store notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.numbers import hash_bucket
from eventlake.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    millis_between,
    period_start,
    periods_between,
)
from eventlake.operators.images.events import BUCKET_BASE_URL, extract_event_urls
from eventlake.operators.storage import inventory
from eventlake.plans.storage.watch_job import build_storage_outputs
from eventlake.session import create_small_dataframe
from eventlake.sources.snapshots import SnapshotTable
from eventlake.sources.topics import TopicLog
from eventlake.streaming.bundles import explode_salts
from eventlake.streaming.redeliveries import drop_redeliveries
from eventlake.streaming.runtime import BatchHandler, RunningJob, StreamRun

# Number of salted join keys that one URL's events are spread across. Must not change for the life of a checkpoint.
NUM_SALTS = 4

# Matching uploads opens six state stores per partition, and RocksDB would preallocate 4 MB for each, even if empty.
_DISABLE_DISK_PREALLOCATION = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}

_ACTION_LOG_SCHEMA = "request_id bigint, received_at timestamp, bucket string, object_key string, size_bytes bigint, event_name string"


def apply_object_action(
    requests: DataFrame, action: BatchHandler, run: StreamRun
) -> StreamingQuery:
    """Run ``action`` on each micro-batch's object changes, and publish the rest to ``subscriptions`` and ``rejects``.

    If the action raises, the stream stops, and resuming the run replays that batch.
    """
    log = TopicLog(requests.sparkSession, run.folder)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        outputs = build_storage_outputs(batch_df)
        subscriptions = outputs.subscriptions.withColumn(
            "topic", F.lit("subscriptions")
        )
        rejects = outputs.rejects.withColumn("topic", F.lit("rejects"))
        log.publish(
            subscriptions.unionByName(rejects, allowMissingColumns=True), batch_name
        )
        action(outputs.changes, batch_name)

    return run.for_each_batch(requests, process_batch)


def make_log_action(log: TopicLog) -> BatchHandler:
    """Return a batch handler that publishes each change exactly once to the ``actions`` topic."""
    return lambda changes, batch_name: log.publish(
        changes.withColumn("topic", F.lit("actions")), f"action-{batch_name}"
    )


def start_storage_actions(
    spark: SparkSession, data_dir: str, run: StreamRun
) -> RunningJob:
    """Start a job that reads storage notifications and logs every object change."""
    log = TopicLog(spark, run.folder)
    query = apply_object_action(
        run.read(spark, data_dir, "storage_notifications"), make_log_action(log), run
    )
    return RunningJob(run, (query,), lambda: log.read("actions", _ACTION_LOG_SCHEMA))


def storage_action_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action log, with one entry for each request that reported an object change."""
    return start_storage_actions(
        spark, data_dir, StreamRun.backlog(spark, "storage-actions")
    ).finish()


def stream_bucket_traffic(requests: DataFrame) -> DataFrame:
    """Compute running totals per bucket and hour, for use in update output mode.

    Redelivered or late records can arrive at any time, so there is no watermark and state is retained indefinitely.
    """
    dedup_keys = [
        *inventory.OBJECT_KEY_COLUMNS,
        "sequencer",
        "event_name",
        "event_time",
        "size_bytes",
    ]
    records = drop_redeliveries(
        inventory.complete_records(requests).select(*dedup_keys, "is_creation"),
        dedup_keys,
    )
    upload_bytes = F.when(F.col("is_creation"), F.col("size_bytes"))
    return records.groupBy(
        "bucket", period_start("event_time", HOUR).alias("hour_start")
    ).agg(
        F.count_if("is_creation").alias("creations"),
        F.count_if(~F.col("is_creation")).alias("removals"),
        F.zeroifnull(F.sum(upload_bytes)).alias("uploaded_bytes"),
        F.max(upload_bytes).alias("largest_upload_bytes"),
    )


def start_bucket_traffic(
    spark: SparkSession, data_dir: str, run: StreamRun
) -> RunningJob:
    """Upsert the hourly rows that each micro-batch updates. They hold running totals, so replays are idempotent."""
    table = SnapshotTable(spark, f"{run.folder}/traffic")
    totals = stream_bucket_traffic(run.read(spark, data_dir, "storage_notifications"))

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.upsert(batch_df, ["bucket", "hour_start"], ["creations + removals"])

    def read_table() -> DataFrame:
        return (
            table.read()
            if table.exists()
            else create_small_dataframe(spark, [], totals.schema.toDDL())
        )

    return RunningJob(
        run, (run.for_each_batch(totals, upsert_batch, mode="update"),), read_table
    )


def bucket_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly uploads, removals and uploaded bytes per bucket, ignoring redelivered notifications."""
    return start_bucket_traffic(
        spark, data_dir, StreamRun.backlog(spark, "bucket-traffic")
    ).finish()


def stream_upload_matches(
    requests: DataFrame,
    events: DataFrame,
    within_seconds: int = MINUTE,
    lateness_seconds: int = DAY,
    base_url: str = BUCKET_BASE_URL,
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Join deduplicated uploads to deduplicated events for the same URL within ``within_seconds``.

    The join key includes a time bucket as well as the URL, so a frequently overwritten object is compared only
    with events close in time. Events are salted across ``num_salts`` keys to reduce skew from bursts on one URL.
    """
    watermark_delay = f"{lateness_seconds} seconds"
    slot_seconds = 2 * within_seconds
    tolerance = F.expr(f"INTERVAL {within_seconds} SECONDS")
    earliest = F.col("event_time") - tolerance
    latest = F.col("event_time") + tolerance
    uploads = (
        inventory.uploads(inventory.complete_records(requests), base_url)
        .withWatermark("uploaded_at", watermark_delay)
        .transform(drop_redeliveries, ["url", "uploaded_at"])
        .withColumns(
            {
                "slot": F.unix_seconds(period_start("uploaded_at", slot_seconds)),
                "salt": explode_salts(num_salts),
            }
        )
    )
    upload_events = (
        extract_event_urls(events, base_url)
        .select(
            "event_id",
            "event_time",
            "url",
            hash_bucket(num_salts, "event_id").alias("salt"),
        )
        .dropna()
        .withWatermark("event_time", watermark_delay)
        .transform(drop_redeliveries, ["event_id", "event_time"])
        .withColumn("slot", F.explode(periods_between(earliest, latest, slot_seconds)))
    )
    matches = uploads.join(upload_events, ["url", "slot", "salt"]).where(
        F.col("uploaded_at").between(earliest, latest)
    )
    lag = F.floor(millis_between("uploaded_at", "event_time")).alias("lag_ms")
    return matches.select("event_id", "uploaded_at", "url", lag)


def start_upload_matches(
    spark: SparkSession, data_dir: str, run: StreamRun, **settings
) -> RunningJob:
    """Start a job that appends upload matches to Parquet. ``settings`` are passed to ``stream_upload_matches``."""
    requests, events = (
        run.read_timed(spark, data_dir, table)
        for table in ("storage_notifications", "cloud_events")
    )
    run = run.with_defaults(_DISABLE_DISK_PREALLOCATION).counting_state_only_live()
    return run.write_parquet(stream_upload_matches(requests, events, **settings))


def upload_event_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bucket uploads joined to their cloud events, with the lag between the two streams."""
    return start_upload_matches(
        spark, data_dir, StreamRun.backlog(spark, "upload-matches")
    ).finish()
