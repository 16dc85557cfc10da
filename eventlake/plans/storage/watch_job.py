"""The storage job, which splits notification requests into object changes, subscription requests and rejects."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.storage import notifications
from eventlake.session import materialize, new_work_dir
from eventlake.sources.landing import read_body_files, read_landed_events
from eventlake.sources.snapshots import replace_tables
from eventlake.sources.tables import read_table, scan_table


@dataclass(frozen=True)
class StorageOutputs:
    """The storage job's output tables. Every request appears exactly once across the three."""

    changes: DataFrame
    subscriptions: DataFrame
    rejects: DataFrame


def build_storage_outputs(requests_df: DataFrame) -> StorageOutputs:
    """Parse each request once and route it to its output. Change fields come from the request's first record."""
    outcome = F.col("outcome")
    is_rejected = outcome.isin(*notifications.REJECTED_OUTCOMES)
    request_columns = ["request_id", "received_at", "topic_arn"]
    change_columns = ["bucket", "object_key", "size_bytes", "event_name"]
    parsed_df = materialize(
        notifications.with_first_record(
            notifications.decode_requests(requests_df)
        ).select(
            *request_columns,
            *change_columns,
            "outcome",
            "envelope_type",
            "subscribe_url",
            F.when(outcome == "subscription", F.col("message")).alias("message"),
            F.when(is_rejected, F.col("body")).alias("body"),
        )
    )
    return StorageOutputs(
        parsed_df.where(outcome == "change").select(*request_columns, *change_columns),
        notifications.filter_subscription_requests(parsed_df),
        parsed_df.where(is_rejected).select(
            *request_columns, outcome.alias("reason"), "body"
        ),
    )


def run_storage_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the ``changes``, ``subscriptions`` and ``rejects`` tables, and return one row per request."""
    outputs = build_storage_outputs(
        read_table(spark, data_dir, "storage_notifications")
    )
    changes_df, subscriptions_df, rejects_df = replace_tables(
        spark, output_dir, **vars(outputs)
    ).values()
    return (
        changes_df.withColumn("outcome", F.lit("change"))
        .unionByName(
            subscriptions_df.withColumn("outcome", F.lit("subscription")),
            allowMissingColumns=True,
        )
        .unionByName(
            rejects_df.withColumnRenamed("reason", "outcome"), allowMissingColumns=True
        )
        .select(
            "request_id", "outcome", "topic_arn", "bucket", "object_key", "size_bytes"
        )
    )


def storage_watch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every notification request, with the bucket, key and size of each change."""
    return run_storage_job(spark, data_dir, new_work_dir(spark, "storage-job"))


def run_envelope_load(
    spark: SparkSession, landing_dir: str, output_dir: str, body_per_file: bool = False
) -> DataFrame:
    """Load a landing directory into the ``envelopes`` table, and write malformed bodies to ``quarantine``.

    Requests are read as JSON Lines, or as one raw body per file if ``body_per_file`` is set. Both tables
    record each request's source file. Returns the envelopes read back from the table.
    """
    requests_df = (read_body_files if body_per_file else read_landed_events)(
        spark, landing_dir
    )
    decoded_df = materialize(
        notifications.decode_notifications(requests_df).select(
            "request_id",
            F.octet_length("body").cast("bigint").alias("body_bytes"),
            "well_formed",
            "envelope_type",
            "notification_id",
            "topic_arn",
            "subject",
            "sent_at",
            "source_file",
            F.when(~F.col("well_formed"), F.col("body")).alias("body"),
        )
    )
    malformed_df = decoded_df.where(~F.col("well_formed")).select(
        "request_id", "source_file", "body"
    )
    return replace_tables(
        spark, output_dir, envelopes=decoded_df.drop("body"), quarantine=malformed_df
    )["envelopes"]


def pending_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriptions awaiting manual confirmation. Confirmation URLs are listed but never requested."""
    requests_df = scan_table(spark, data_dir, "storage_notifications").where(
        notifications.may_be_subscription()
    )
    return notifications.get_pending_subscriptions(
        notifications.decode_notifications(requests_df)
    )


def object_records_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from every notification, including those skipped by first-record-only parsing."""
    decoded_df = notifications.decode_requests(
        read_table(spark, data_dir, "storage_notifications")
    )
    return notifications.extract_object_changes(
        decoded_df.select("request_id", "records"), "all"
    )
