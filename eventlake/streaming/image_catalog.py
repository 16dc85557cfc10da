"""Maintain a catalog of image classifications from a stream of bucket notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.images import classify
from eventlake.operators.images.events import BUCKET_BASE_URL
from eventlake.operators.images.predictions import select_top_prediction
from eventlake.operators.lookup import Lookup
from eventlake.operators.storage import inventory, notifications
from eventlake.plans.images.classify_job import (
    ModelLoader,
    resolve_model_loader,
    load_label_lookup,
    read_stored_objects,
)
from eventlake.session import materialize, create_small_dataframe
from eventlake.sources.landing import read_body_files
from eventlake.sources.snapshots import SnapshotTable
from eventlake.sources.topics import TopicLog
from eventlake.streaming.runtime import RunningJob, StreamRun

CATALOG_SCHEMA = "bucket string, object_key string, modified_at timestamp, outcome string, class_id int, label string, score float"
SET_ASIDE = "set_aside"
SET_ASIDE_SCHEMA = "request_id bigint, record_index int, reason string, body string"


def start_image_catalog(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun,
    load_model: ModelLoader | None = None,
    body_dir: str | None = None,
    base_url: str = BUCKET_BASE_URL,
) -> RunningJob:
    """Validate the model and the labels, then classify each batch's uploads and upsert them into ``catalog``.

    Requests are read from ``storage_notifications``, or from ``body_dir`` with one body per file. Deleted objects
    keep a tombstone, so a late create event can't restore them. Subscription requests, rejects and incomplete
    records go to the dead-letter topic ``set_aside``.
    """
    load_model = resolve_model_loader(spark, data_dir, load_model)
    labels = classify.build_class_labels(load_label_lookup(spark, data_dir))
    topic_log = TopicLog(spark, run.folder)
    catalog = SnapshotTable(spark, f"{run.folder}/catalog")

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        is_change = F.col("outcome") == "change"
        dead_letter_body = F.when(~is_change, F.col("body")).alias("body")
        requests = materialize(
            notifications.decode_requests(batch).select(
                "request_id", "outcome", "records", dead_letter_body
            )
        )
        records = inventory.validate_records(requests)
        non_change_requests = requests.where(~is_change).select(
            "request_id", F.col("outcome").alias("reason"), "body"
        )
        incomplete = records.where(~F.col("is_complete")).withColumn(
            "reason", F.lit("incomplete_record")
        )
        topic_log.publish(
            non_change_requests.unionByName(
                incomplete, allowMissingColumns=True
            ).withColumn("topic", F.lit(SET_ASIDE)),
            batch_name,
        )

        url = F.when(F.col("is_creation"), inventory.object_url(base_url))
        changes = materialize(
            inventory.get_latest_changes(records.where("is_complete")).withColumn(
                "url", url
            )
        )
        classified = select_top_prediction(
            classify.classify_objects(
                read_stored_objects(changes, data_dir), load_model, labels
            )
        )
        prediction_lookup = Lookup(
            classified.select("url", "outcome", "class_id", "label", "score"), ["url"]
        )
        outcome = F.when(
            F.col("is_creation"), F.coalesce("outcome", F.lit("fetch_failed"))
        )
        entries = prediction_lookup.join(changes, "left").withColumn("outcome", outcome)
        catalog.upsert(entries, inventory.OBJECT_KEY_COLUMNS, inventory.PRECEDENCE)

    def read_catalog() -> DataFrame:
        empty = create_small_dataframe(spark, [], CATALOG_SCHEMA)
        if not catalog.exists():
            return empty
        return (
            catalog.read()
            .where("is_creation")
            .withColumnRenamed("event_time", "modified_at")
            .select(*empty.columns)
        )

    if body_dir:
        stream = read_body_files(spark, body_dir, streaming=True)
    else:
        stream = run.read(spark, data_dir, "storage_notifications")
    return RunningJob(run, (run.for_each_batch(stream, process_batch),), read_catalog)


def image_catalog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification of each existing object, handling out-of-order uploads, overwrites and deletes."""
    return start_image_catalog(
        spark, data_dir, StreamRun.backlog(spark, "image-catalog")
    ).finish()
