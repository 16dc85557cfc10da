"""Readers for raw landing files: request bodies, text files and stored objects."""

from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources.file_tree import FILES_PER_TASK, FileTree, task_count
from eventlake.sources.files import Folder

LANDED_REQUEST_SCHEMA = "request_id bigint, received_at timestamp, body string"


def _source_file():
    return F.col("_metadata.file_path").alias("source_file")


def read_landed_events(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read JSON Lines requests as ``request_id, received_at, body``, adding ``source_file``.

    The body is encoded as a JSON string, so it may be empty or multiline while the files stay splittable.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.schema(LANDED_REQUEST_SCHEMA).json(path).select("*", _source_file())


def read_body_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read one request per file, using the path hash as its ID and the modification time as ``received_at``."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("request_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
        _source_file(),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files whose line order matters, such as label files, as ``source_file, line_no, line_text``."""
    files = spark.read.text(path, wholetext=True)
    lines = files.select(
        _source_file(),
        F.posexplode(F.split("value", r"\r?\n")).alias("line_no", "line_text"),
    )
    return lines.withColumn("line_no", F.col("line_no").cast("bigint") + 1)


def read_object_files(spark: SparkSession, path: str, base_url: str) -> DataFrame:
    """Read a mounted or mirrored bucket as ``url, stored_at, content``; ``base_url`` replaces ``path`` in URLs.

    Executors list and read the files. Listing falls back to the driver if PyArrow can't open the directory.
    """
    tree = FileTree.open(spark, path)
    objects = tree.read(spark) if tree else _scan_binary_files(spark, path)
    return objects.select(
        F.concat(F.lit(base_url), "key").alias("url"), "stored_at", "content"
    )


def _scan_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read with ``binaryFile``. Spark lists empty files but never scans them, so add them with a null timestamp."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    root = f"{Folder(spark, path).absolute_path()}/"
    key = F.substr("path", F.instr("path", root) + len(root))
    scanned = files.select(
        key.alias("key"), F.col("modificationTime").alias("stored_at"), "content"
    )
    listed_keys = pa.array(
        [unquote(urlsplit(uri).path).removeprefix(root) for uri in files.inputFiles()],
        pa.string(),
    )
    scanned = scanned.coalesce(task_count(spark, len(listed_keys), FILES_PER_TASK))
    empty_files = spark.createDataFrame(pa.table({"key": listed_keys})).join(
        scanned, "key", "left_anti"
    )
    return scanned.unionByName(
        empty_files.withColumn("content", F.lit(b"")), allowMissingColumns=True
    )
