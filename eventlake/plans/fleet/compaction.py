"""Compact the fuel stream's JSON output. Each new run writes its own directory, and messages overlap across runs."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import utc_date
from eventlake.sources.files import Folder
from eventlake.sources.snapshots import SnapshotTable

OUTLIER_SCHEMA = (
    "message_id bigint, enqueued_at timestamp, car_id int, weather_condition string, "
    "fuel_efficiency float, fuel_avg double"
)


def read_run_folders(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Read outliers from all runs. Folders are named by start time in seconds; ``run_no`` numbers them from 1."""
    folder_names = sorted(
        filter(str.isdecimal, Folder(spark, runs_dir).names()), key=int
    )
    if not folder_names:
        raise FileNotFoundError(f"No run folder in {runs_dir}")
    # Read each folder separately; otherwise Spark includes files that the stream never committed.
    run_dfs = (
        spark.read.schema(OUTLIER_SCHEMA)
        .json(f"{runs_dir}/{folder_name}")
        .withColumn("run_no", F.lit(run_no))
        for run_no, folder_name in enumerate(folder_names, start=1)
    )
    return functools.reduce(DataFrame.unionByName, run_dfs)


def run_outlier_compaction(
    spark: SparkSession, runs_dir: str, output_dir: str
) -> DataFrame:
    """Deduplicate outliers by message, keeping the latest run's row, and overwrite the ``fuel_outliers`` table."""
    outliers = read_run_folders(spark, runs_dir)
    detail_columns = [
        column for column in outliers.columns if column not in ("message_id", "run_no")
    ]
    latest = outliers.groupBy("message_id").agg(
        F.max(F.struct("run_no", *detail_columns)).alias("latest")
    )
    compacted = latest.select("message_id", "latest.*").withColumn(
        "enqueue_date", utc_date("enqueued_at")
    )
    table = SnapshotTable(spark, f"{output_dir}/fuel_outliers", "enqueue_date")
    # Rebalancing produces evenly sized files by splitting large date partitions and coalescing small ones.
    return table.replace(compacted.hint("rebalance", "enqueue_date")).drop(
        "enqueue_date"
    )
