"""Production monitoring reports for the classifier: outcome rates, top labels and label coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.time import utc_date
from eventlake.functions.vectors import is_above
from eventlake.operators.images import predictions
from eventlake.operators.images.events import BLOB_UPLOAD, BUCKET_UPLOAD
from eventlake.operators.lookup import Lookup
from eventlake.plans.images.classify_job import (
    load_top_k_predictions,
    event_classifier,
    load_label_lookup,
)
from eventlake.sources.tables import read_table


def _load_dated_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes_df = event_classifier(spark, data_dir)(
        read_table(spark, data_dir, "cloud_events")
    )
    return outcomes_df.withColumn("event_date", utc_date("event_time"))


def classification_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each outcome per day and storage provider."""
    event_type = F.col("event_type")
    provider = (
        F.when(event_type == BUCKET_UPLOAD, "bucket")
        .when(event_type == BLOB_UPLOAD, "blob")
        .otherwise("other")
    )
    counts_df = (
        _load_dated_outcomes(spark, data_dir)
        .groupBy("event_date", provider.alias("provider"), "outcome")
        .agg(F.count("*").alias("event_count"), F.count_distinct("url").alias("urls"))
    )
    total_events = F.sum("event_count").over(
        Window.partitionBy("event_date", "provider")
    )
    return counts_df.withColumn("outcome_share", F.col("event_count") / total_events)


def daily_top_labels(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each day's ``top`` nouns by distinct image count, each with its highest-scoring example."""
    classified_df = (
        _load_dated_outcomes(spark, data_dir)
        .where("outcome = 'ok'")
        .dropna(subset="event_date")
    )
    images_df = classified_df.groupBy("event_date", "noun", "url", "score").count()
    nouns_df = images_df.groupBy("event_date", "noun").agg(
        F.count("*").alias("images"),
        F.sum("count").alias("event_count"),
        F.max("score").alias("best_score"),
        F.min_by("url", F.struct(-F.col("score"), "url")).alias("example_url"),
    )
    rank = F.row_number().over(
        Window.partitionBy("event_date").orderBy(F.desc("images"), "noun")
    )
    return nouns_df.select(
        "event_date", rank.alias("rank_no"), *nouns_df.columns[1:]
    ).where(F.col("rank_no") <= top)


def label_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed events per unlabelled class, to show which labels to add first."""
    label_lookup = Lookup(load_label_lookup(spark, data_dir), ["class_id"])
    exploded_df = predictions.label_predictions(
        load_top_k_predictions(spark, data_dir), label_lookup
    ).select(
        "scored_at",
        F.size(F.filter("predictions.label", F.isnull)).alias("causes"),
        F.posexplode("predictions").alias("index", "class"),
    )
    unlabelled_df = exploded_df.where(F.col("class.label").isNull())
    return unlabelled_df.groupBy("class.class_id").agg(
        F.count("*").alias("failed_events"),
        F.count_if(F.col("index") == 0).alias("as_best"),
        F.count_if(F.col("causes") == 1).alias("sole_cause"),
        F.count_if(~is_above(F.col("class.score"), 0.0)).alias("not_above_zero"),
        F.min("scored_at").alias("first_seen_at"),
    )
