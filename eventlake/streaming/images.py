"""Classify images as their upload events arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.plans.images.classify_job import event_classifier
from eventlake.sources.topics import TopicLog
from eventlake.streaming.redeliveries import drop_redeliveries
from eventlake.streaming.runtime import RunningJob, StreamRun

OUTBOX_SCHEMA = "event_id string, media_url string, phrase string, confidence_pct int, caption string"
FAILURE_SCHEMA = "event_id string, media_url string, outcome string, status int"


def write_outbox(
    events: DataFrame, classifier: Callable[[DataFrame], DataFrame], run: StreamRun
) -> RunningJob:
    """Publish each event once, to ``outbox`` with its caption or to ``failures``. Captions are queued, not posted.

    An event may be redelivered at any time, so the deduplication state never expires.
    """
    topic_log = TopicLog(events.sparkSession, run.folder)

    def publish_batch(batch: DataFrame, batch_name: str) -> None:
        topic = (
            F.when(F.col("outcome") == "ok", "outbox")
            .otherwise("failures")
            .alias("topic")
        )
        result_columns = ["outcome", "status", "phrase", "confidence_pct", "caption"]
        topic_log.publish(
            classifier(batch).select(
                topic, "event_id", F.col("url").alias("media_url"), *result_columns
            ),
            batch_name,
        )

    query = run.for_each_batch(drop_redeliveries(events, ["event_id"]), publish_batch)
    return RunningJob(run, (query,), lambda: topic_log.read("outbox", OUTBOX_SCHEMA))


def start_caption_outbox(
    spark: SparkSession, data_dir: str, run: StreamRun, **settings
) -> RunningJob:
    """Validate the model and the labels, then queue a caption for each image that can be classified.

    ``settings``, such as a custom ``load_model``, are passed to ``event_classifier``.
    """
    classifier = event_classifier(spark, data_dir, **settings)
    return write_outbox(run.read(spark, data_dir, "cloud_events"), classifier, run)


def caption_outbox_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captions queued for posting, one per event, each with its image URL."""
    return start_caption_outbox(
        spark, data_dir, StreamRun.backlog(spark, "caption-outbox")
    ).finish()
