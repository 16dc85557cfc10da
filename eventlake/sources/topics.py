"""Append-only sinks that support fan-in from multiple streams and fan-out to multiple topics.

Spark's file sink supports only one query and one directory. A topic log routes a micro-batch's rows by their
``topic`` column, writes them in one pass and publishes them exactly once, even if the batch is replayed.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from eventlake.session import create_small_dataframe
from eventlake.sources.files import Folder


class TopicLog:
    """Parquet batches under ``<path>/<topic>/<batch name>``, readable as a table or as a stream.

    New batches use the ``compression`` codec, which defaults to the session's. A topic may mix codecs.
    """

    def __init__(self, spark: SparkSession, path: str, compression: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._options = {"compression": compression} if compression else {}

    def publish(self, rows: DataFrame, batch_name: str) -> None:
        """Append ``rows`` to their topics. Replaying a batch name only completes the original commit.

        The whole batch is staged before it becomes visible in any topic, so all topics get rows from the same
        attempt even if the process crashes partway through publishing.
        """
        writer = (
            rows.write.partitionBy("topic").format("parquet").options(**self._options)
        )
        _stage_batch(self._folder, batch_name, rows, writer)
        self.finish_batch(batch_name)

    def finish_batch(self, batch_name: str) -> bool:
        """Commit a staged batch's remaining topics. Return False if it isn't staged and must still be computed."""
        staging_dir = f"_sealed/{batch_name}"
        for name in self._folder.names(staging_dir):
            if name.startswith("topic="):
                self._folder.promote(
                    f"{staging_dir}/{name}",
                    f"{name.removeprefix('topic=')}/{batch_name}",
                )
        return self._folder.exists(staging_dir)

    def has_topic(self, topic: str) -> bool:
        return self._folder.exists(topic)

    def read(self, topic: str, schema: StructType | str) -> DataFrame:
        """Read all rows published to a topic so far."""
        return self._load(self._spark.read, topic, schema)

    def read_batches(
        self, topic: str, schema: str, batch_names: Iterable[str]
    ) -> DataFrame:
        """Read the given batches of a topic without listing any others."""
        folders = [f"{topic}/{name}" for name in batch_names]
        paths = [
            f"{self._folder.path}/{folder}"
            for folder in folders
            if self._folder.exists(folder)
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self._spark, [], schema)
        )

    def stream(self, topic: str, schema: StructType | str) -> DataFrame:
        """Read a topic as a streaming source for a downstream query."""
        return self._load(self._spark.readStream, topic, schema)

    def _load(self, reader, topic: str, schema: StructType | str) -> DataFrame:
        self._folder.make(topic)
        return (
            reader.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(f"{self._folder.path}/{topic}")
        )


def publish_files(rows: DataFrame, path: str, format: str, batch_name: str) -> None:
    """Publish a batch's files to a flat directory exactly once, even if the batch is replayed."""
    folder = Folder(rows.sparkSession, path)
    staging_dir = _stage_batch(folder, batch_name, rows, rows.write.format(format))
    for name in folder.names(staging_dir):
        if name.startswith("part-") and folder.size_bytes(f"{staging_dir}/{name}"):
            folder.promote(f"{staging_dir}/{name}", name)


def _stage_batch(
    folder: Folder, batch_name: str, rows: DataFrame, writer: DataFrameWriter
) -> str:
    """Stage a batch unless an earlier attempt already did, and return its staging subdirectory."""
    staging_dir = f"_sealed/{batch_name}"
    if folder.exists(staging_dir):
        # A stateful query commits its state only if the batch is consumed.
        rows.write.format("noop").mode("append").save()
    else:
        attempt_dir = f"_attempts/{uuid.uuid4().hex}"
        writer.save(f"{folder.path}/{attempt_dir}")
        folder.promote(attempt_dir, staging_dir)
    return staging_dir
