"""File and Kafka message streams, normalized to the schema that the telemetry operators expect.

Kafka requires the ``spark-sql-kafka`` package on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventlake.sources.tables import SCHEMAS

_OFFSET_BITS = 48


@dataclass(frozen=True)
class Endpoint:
    """A message source or sink, defined by a Spark format and its options."""

    format: str
    options: Mapping[str, str]

    @classmethod
    def files(cls, path: str, format: str = "parquet") -> "Endpoint":
        return cls(format, {"path": path})

    @classmethod
    def kafka_source(
        cls, servers: str, topic: str, consumer_group: str | None = None
    ) -> "Endpoint":
        options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
        }
        return cls(
            "kafka",
            options | ({"kafka.group.id": consumer_group} if consumer_group else {}),
        )

    @classmethod
    def kafka_sink(cls, servers: str, topic: str) -> "Endpoint":
        return cls("kafka", {"kafka.bootstrap.servers": servers, "topic": topic})

    def capped(self, max_per_batch: int | None) -> "Endpoint":
        """Return this source with a rate limit, in messages for Kafka and files otherwise. ``None`` is a no-op."""
        if max_per_batch is None:
            return self
        return Endpoint(
            self.format, {**self.options, self._cap_option: str(max_per_batch)}
        )

    def uncapped(self) -> "Endpoint":
        return Endpoint(
            self.format,
            {
                key: value
                for key, value in self.options.items()
                if key != self._cap_option
            },
        )

    @property
    def _cap_option(self) -> str:
        return (
            "maxOffsetsPerTrigger" if self.format == "kafka" else "maxFilesPerTrigger"
        )


def read_messages(
    spark: SparkSession, source: Endpoint, max_per_batch: int | None = None
) -> DataFrame:
    """Stream ``message_id, partition_no, enqueued_time, landed_at, body``, with an optional rate limit."""
    reader = spark.readStream.format(source.format).options(
        **source.capped(max_per_batch).options
    )
    if source.format == "kafka":
        return from_kafka_records(reader.load())
    return reader.schema(SCHEMAS["enriched_messages"]).load()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, packing partition and offset into ``message_id``."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        F.col("partition").alias("partition_no"),
        F.unix_seconds("timestamp").alias("enqueued_time"),
        F.current_timestamp().alias("landed_at"),
        F.col("value").alias("body"),
    )


def write_messages(messages: DataFrame, sink: Endpoint) -> DataStreamWriter:
    """Return a writer that sends one message per row, to be started by a ``StreamRun``.

    Kafka sinks receive only ``body``, without a key. File sinks keep all columns.
    """
    if sink.format == "kafka":
        messages = messages.select(F.col("body").alias("value"))
    return messages.writeStream.format(sink.format).options(**sink.options)
