"""Incremental score loads, keyed by content hash so that identical content is scored only once."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.images.scoring import best_class_and_score, score_objects
from eventlake.plans.daily import Load, plan_daily_loads
from eventlake.plans.images.classify_job import ModelLoader, load_default_model
from eventlake.session import materialize, new_work_dir, create_small_dataframe
from eventlake.sources.snapshots import SnapshotTable
from eventlake.sources.tables import read_rows_by_location, scan_with_row_locations

_STORE_SCHEMA = "content_sha256 string, load_date date, objects bigint, status string, best_class int, best_score float"
_RESULT_COLUMNS = ("status", "best_class", "best_score")


def _content_hash() -> Column:
    return F.sha2("content", 256).alias("content_sha256")


def merge_scores(
    scores_table: SnapshotTable, load: Load, load_model: ModelLoader
) -> None:
    """Count one day's objects by ``content_sha256``, and score any content that is not yet in the table.

    Only hashes are shuffled. The content for each new hash is then read once, by row location (``place``).
    The table has one row per hash and ``load_date``, so each load writes only its own partition.
    """
    if scores_table.has_load(load.id):
        return
    existing_df = (
        scores_table.read()
        if scores_table.exists()
        else create_small_dataframe(load.rows.sparkSession, [], _STORE_SCHEMA)
    )
    counts_df = load.rows.groupBy("content_sha256").agg(
        F.count("*").alias("objects"), F.min("place").alias("place")
    )
    existing_scores_df = aggregate_content_scores(existing_df).select(
        "content_sha256", *_RESULT_COLUMNS
    )
    joined_df = materialize(
        counts_df.join(existing_scores_df, "content_sha256", "left")
    ).dropna(subset="content_sha256")

    unscored_df = joined_df.where(F.col("status").isNull()).drop(*_RESULT_COLUMNS)
    scored_df = score_objects(
        read_rows_by_location(unscored_df, "stored_objects").select(
            _content_hash(), "content"
        ),
        load_model,
    )
    new_scores_df = unscored_df.join(
        scored_df.select("content_sha256", "status", *best_class_and_score()),
        "content_sha256",
    )
    partition_df = (
        joined_df.dropna(subset="status")
        .unionByName(new_scores_df)
        .withColumn("load_date", F.lit(load.day).cast("date"))
    )
    scores_table.replace_partitions(partition_df.select(*existing_df.columns), load.id)


def aggregate_content_scores(scores_df: DataFrame) -> DataFrame:
    """Aggregate to one row per content hash, with its ``first_load_date`` and total ``objects`` count."""
    result_aggs = (F.max(name).alias(name) for name in _RESULT_COLUMNS)
    load_aggs = F.min("load_date").alias("first_load_date"), F.sum("objects").alias(
        "objects"
    )
    return scores_df.groupBy("content_sha256").agg(*load_aggs, *result_aggs)


def run_score_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    load_model: ModelLoader | None = None,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Apply daily loads to the ``content_scores`` table in date order, and return one row per content hash."""
    load_model = load_model or load_default_model(spark, data_dir)
    scores_table = SnapshotTable(spark, f"{output_dir}/content_scores", "load_date")
    objects_df = scan_with_row_locations(spark, data_dir, "stored_objects").select(
        "stored_at", "place", _content_hash()
    )
    for load in plan_daily_loads(objects_df, "stored_at", last_day):
        merge_scores(scores_table, load, load_model)
    return aggregate_content_scores(scores_table.read())


def incremental_scoring_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per content hash, with its URL count and the score from the day it first appeared."""
    return run_score_load(spark, data_dir, new_work_dir(spark, "score-store"))
