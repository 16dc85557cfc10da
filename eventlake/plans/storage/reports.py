"""Reports on bucket contents, object change history and notification delivery."""

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.numbers import distinct_sketch
from eventlake.functions.time import HOUR, millis_between, period_start
from eventlake.operators.images.events import BUCKET_BASE_URL, extract_event_urls
from eventlake.operators.ordered import next_value, previous_non_null, running_count
from eventlake.operators.storage import inventory, notifications
from eventlake.sources.tables import read_table, scan_table


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.complete_records(
        read_table(spark, data_dir, "storage_notifications")
    )


def _load_live_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.filter_live_objects(
        inventory.get_latest_changes(_load_records(spark, data_dir))
    )


def object_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each object's changes in order of occurrence, marking each as a create, overwrite or remove."""
    is_creation = F.col("is_creation")
    versions = inventory.build_object_timelines(_load_records(spark, data_dir)).scan(
        version_no=running_count(is_creation),
        existed=previous_non_null(is_creation),
        superseded_at=next_value(F.col("event_time")),
    )
    change_kind = (
        F.when(~is_creation, "remove")
        .when(F.col("existed"), "overwrite")
        .otherwise("create")
    )
    return versions.rows.select(
        *inventory.OBJECT_KEY_COLUMNS,
        "version_no",
        change_kind.alias("change_kind"),
        F.when(is_creation, F.col("size_bytes")).alias("size_bytes"),
        F.col("event_time").alias("changed_at"),
        "superseded_at",
        "principal_id",
    )


def bucket_size_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly changes per bucket, with the live object count and total bytes at the end of each hour."""
    live_flag = F.col("is_creation").cast("int")
    live_bytes = live_flag * F.col("size_bytes")
    timelines = inventory.build_object_timelines(_load_records(spark, data_dir)).scan(
        present_before=previous_non_null(live_flag),
        bytes_before=previous_non_null(live_bytes),
    )
    hourly_df = timelines.rows.groupBy(
        "bucket", period_start("event_time", HOUR).alias("hour_start")
    ).agg(
        F.count_if("is_creation").alias("creations"),
        F.count_if(~F.col("is_creation")).alias("removals"),
        F.sum(live_bytes - F.zeroifnull("bytes_before")).alias("net_bytes"),
        F.sum(live_flag - F.zeroifnull("present_before")).alias("net_objects"),
    )
    # Skew is not a concern for this window: after aggregation, each bucket has at most one row per hour.
    running_window = Window.partitionBy("bucket").orderBy("hour_start")
    running_totals = {
        "live_objects": F.sum("net_objects").over(running_window),
        "live_bytes": F.sum("net_bytes").over(running_window),
    }
    return hourly_df.withColumns(running_totals).drop("net_objects")


def object_lifetimes(
    spark: SparkSession, data_dir: str, brief_seconds: int = HOUR
) -> DataFrame:
    """Report overwritten, removed and short-lived uploads per bucket, to help choose a storage class.

    An upload is short-lived if it lasts less than ``brief_seconds`` (one hour by default).
    """
    timelines = inventory.build_object_timelines(_load_records(spark, data_dir))
    uploads_df = timelines.scan(
        ending=next_value(F.struct("is_creation", "event_time"))
    ).rows.where("is_creation")
    # Clamp to zero, since clock skew can give a later change an earlier timestamp.
    clamped_seconds = F.greatest(
        millis_between("event_time", "ending.event_time") / 1000, F.lit(0.0)
    )
    lifetime_seconds = F.when(F.col("ending").isNotNull(), clamped_seconds)
    return uploads_df.groupBy("bucket").agg(
        F.count("*").alias("uploads"),
        F.count_if("ending.is_creation").alias("overwritten"),
        F.count_if(~F.col("ending.is_creation")).alias("removed"),
        F.count_if(lifetime_seconds < brief_seconds).alias("brief_uploads"),
        F.sum(
            F.when(lifetime_seconds < brief_seconds, F.col("size_bytes")).otherwise(0)
        ).alias("brief_bytes"),
        F.avg(lifetime_seconds).alias("mean_lifetime_seconds"),
    )


def prefix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up object counts and bytes by bucket and prefix, at every depth. Prefix ``''`` is the bucket root."""
    key = F.col("object_key")
    folder = F.left(key, F.length(key) - F.length(F.substring_index(key, "/", -1)))
    # Pre-aggregate by folder so that only folder rows are exploded into their ancestor prefixes.
    folders_df = (
        _load_live_objects(spark, data_dir)
        .groupBy("bucket", folder.alias("folder"))
        .agg(
            F.count("*").alias("objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )
    depths = F.sequence(F.lit(0), F.regexp_count("folder", F.lit("/")))
    prefix = F.when(F.col("depth") == 0, "").otherwise(
        F.expr("concat(substring_index(folder, '/', depth), '/')")
    )
    return (
        folders_df.withColumn("depth", F.explode(depths))
        .groupBy("bucket", prefix.alias("prefix"), "depth")
        .agg(
            *(F.sum(name).alias(name) for name in ("objects", "total_bytes")),
            *(
                F.max(name).alias(name)
                for name in ("largest_bytes", "last_modified_at")
            ),
        )
    )


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate content, with its oldest copy and the bytes reclaimable by deleting the others."""
    per_bucket_df = (
        _load_live_objects(spark, data_dir)
        .where((F.col("etag") != "") & (F.col("size_bytes") > 0))
        .groupBy("etag", "size_bytes", "bucket")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("modified_at", *inventory.OBJECT_KEY_COLUMNS)).alias(
                "oldest"
            ),
        )
    )
    per_content_df = per_bucket_df.groupBy("etag", "size_bytes").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("buckets"),
        F.min("oldest").alias("oldest"),
    )
    return per_content_df.where(F.col("copies") > 1).select(
        "etag",
        "size_bytes",
        "copies",
        "buckets",
        (F.col("size_bytes") * (F.col("copies") - 1)).alias("spare_bytes"),
        F.col("oldest.bucket").alias("keep_bucket"),
        F.col("oldest.object_key").alias("keep_key"),
    )


def bucket_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bucket's upload count, approximate distinct key count and approximate median and p99 sizes."""
    size_percentiles = F.percentile_approx("size_bytes", [0.5, 0.99])
    return (
        _load_records(spark, data_dir)
        .where("is_creation")
        .groupBy("bucket")
        .agg(
            F.count("*").alias("uploads"),
            F.hll_sketch_estimate(distinct_sketch(F.col("object_key"))).alias(
                "distinct_keys"
            ),
            size_percentiles[0].alias("median_bytes"),
            size_percentiles[1].alias("p99_bytes"),
        )
    )


def topic_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's redeliveries, rejections, latency and records skipped by first-record-only parsing."""
    requests_df = notifications.decode_requests(
        read_table(spark, data_dir, "storage_notifications")
    ).where("well_formed")
    deliveries_df = requests_df.select(
        "topic_arn",
        "outcome",
        F.nullif("notification_id", F.lit("")).alias("notification_id"),
        (F.array_size("records") - 1).alias("skipped"),
        millis_between("sent_at", "received_at").alias("delay"),
    )
    return deliveries_df.groupBy("topic_arn").agg(
        F.count("*").alias("requests"),
        (F.count("notification_id") - F.count_distinct("notification_id")).alias(
            "redeliveries"
        ),
        F.count_if(F.col("outcome") == "subscription").alias("subscriptions"),
        F.count_if(F.col("outcome").isin(*notifications.REJECTED_OUTCOMES)).alias(
            "rejected"
        ),
        F.zeroifnull(F.sum("skipped")).alias("skipped_records"),
        F.avg("delay").alias("mean_delay_ms"),
        F.max("delay").alias("max_delay_ms"),
    )


def upload_reconciliation(
    spark: SparkSession,
    data_dir: str,
    base_url: str = BUCKET_BASE_URL,
    suffix: str = ".pgm",
) -> DataFrame:
    """Find bucket images the classifier misses: those absent from notifications, cloud events or stored objects."""
    sources = {
        "is_notified": inventory.uploads(_load_records(spark, data_dir), base_url),
        "is_announced": extract_event_urls(
            read_table(spark, data_dir, "cloud_events"), base_url
        ),
        "is_stored": scan_table(spark, data_dir, "stored_objects").dropna(
            subset="content"
        ),
    }
    source_urls_df = functools.reduce(
        DataFrame.unionByName,
        (df.select("url", F.lit(name).alias("source")) for name, df in sources.items()),
    )
    images_df = source_urls_df.where(
        F.col("url").startswith(base_url) & F.col("url").endswith(suffix)
    )
    flags_df = images_df.groupBy("url").agg(
        *(F.bool_or(F.col("source") == name).alias(name) for name in sources)
    )
    return flags_df.where(~F.least(*sources))
