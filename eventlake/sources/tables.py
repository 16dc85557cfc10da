"""Readers for the raw input tables at ``<data_dir>/<name>.parquet``, each a file or a directory."""

import functools
import itertools
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import materialize, create_small_dataframe
from eventlake.sources.files import Folder

SCHEMAS = {
    "fleet_messages": (
        "message_id bigint, partition_no int, publisher string, enqueued_time bigint, "
        "landed_at timestamp, body binary"
    ),
    "enriched_messages": (
        "message_id bigint, partition_no int, enqueued_time bigint, landed_at timestamp, body binary"
    ),
    "weather_observations": (
        "observation_id bigint, station_id bigint, latitude double, longitude double, "
        "observed_at timestamp, received_at timestamp, temperature int, weather_condition string"
    ),
    "driver_assignments": (
        "assignment_id bigint, car_id string, driver_id bigint, assigned_at timestamp, recorded_at timestamp"
    ),
    "storage_notifications": "request_id bigint, received_at timestamp, request_path string, body string",
    "cloud_events": "event_id string, event_time timestamp, event_type string, body string",
    "stored_objects": "url string, stored_at timestamp, content binary, reviewed_uid string",
    "score_vectors": "event_id string, scored_at timestamp, scores array<float>",
    "model_weights": "class_index bigint, bias float, weights array<float>",
    "label_name_lines": "line_no bigint, line_text string",
    "class_map_lines": "line_no bigint, line_text string",
}

# Spark doesn't create input splits smaller than 4 MB, but 128 kB of compressed JSON bodies is
# enough work to justify a separate task.
_SMALLEST_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10
# Each bitmask covers 64 rows. A broadcast holds up to this many (about 40 MB), plus those of one more file.
_MASKS_PER_BROADCAST = 250_000


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a raw table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def scan_with_row_locations(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a raw table, adding a ``place`` struct (file path and row index) for ``read_rows_by_location``."""
    location = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return scan_table(spark, data_dir, name).withColumn("place", location)


def read_rows_by_location(locations: DataFrame, name: str) -> DataFrame:
    """Read the raw table rows identified by the ``place`` column of ``locations``, without shuffling them.

    This lets a join on a narrow key select rows with a wide column. Only files with selected rows are opened.
    The selection is broadcast to the scan as a bitmap with one bit per row, for a bounded group of files at a time.
    """
    spark = locations.sparkSession
    word = F.shiftright("row", 6)
    bit = F.expr("shiftleft(1L, int(row % 64))")
    masks = materialize(
        locations.select("place.*")
        .groupBy("file", word.alias("word"))
        .agg(F.bit_or(bit).alias("mask"))
    )
    mask_counts = masks.groupBy("file").count().collect()
    running_totals = itertools.accumulate(count for _, count in mask_counts)
    scans = []
    for _, group in itertools.groupby(
        zip(mask_counts, running_totals), lambda entry: entry[1] // _MASKS_PER_BROADCAST
    ):
        uris = [file for (file, _), _ in group]
        paths = [re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]
        table = spark.read.schema(SCHEMAS[name]).parquet(*paths)
        with_locations = table.withColumns(
            {"file": F.col("_metadata.file_path"), "row": F.col("_metadata.row_index")}
        )
        group_masks = F.broadcast(masks.where(F.col("file").isin(uris)))
        with_masks = with_locations.withColumn("word", word).join(
            group_masks, ["file", "word"]
        )
        scans.append(
            with_masks.where(F.col("mask").bitwiseAND(bit) != 0).select(*table.columns)
        )
    return (
        functools.reduce(DataFrame.union, scans)
        if scans
        else create_small_dataframe(spark, [], SCHEMAS[name])
    )


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a raw table's files in bytes."""
    return Folder(spark, data_dir).size_bytes(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with enough partitions for parallel parsing.

    The table is repartitioned if its input splits would leave half the cores idle. Large tables are never shuffled.
    """
    table = scan_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if Folder(spark, data_dir).entry_count(f"{name}.parquet") >= num_cores:
        return table
    size_bytes = table_bytes(spark, data_dir, name)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        table.repartition(num_partitions)
        if num_partitions >= 2 * (1 + size_bytes // _SMALLEST_SPLIT_BYTES)
        else table
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a raw table as a file stream. Without a limit, all available files form one micro-batch."""
    if not Folder(spark, data_dir).exists(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
