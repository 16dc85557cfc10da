"""Persistent log of how many late rows a stream's watermark drops."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlake.sources.files import Folder

LATE_ROW_SCHEMA = (
    "query_id string, batch_no bigint, watermark timestamp, dropped bigint"
)

_log = logging.getLogger(__name__)


class LateRowLog:
    """Writes one entry and logs one warning for each micro-batch that dropped late rows.

    ``dropped`` comes from Spark's stateful operator metrics. Late rows with the same window and key that a task has
    partially aggregated count as one, so it is a lower bound that is 0 only if no rows were dropped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def record(self, query: StreamingQuery) -> None:
        """Record the query's recent batches that dropped late rows, skipping any already recorded."""
        for progress in query.recentProgress:
            dropped_count = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped_count and not self._folder.exists(
                file_name := f"{progress.id}-{progress.batchId}.json"
            ):
                watermark = progress.eventTime.get("watermark")
                entry = {
                    "query_id": str(progress.id),
                    "batch_no": progress.batchId,
                    "watermark": watermark,
                }
                self._folder.publish_text(
                    file_name, json.dumps(entry | {"dropped": dropped_count})
                )
                _log.warning(
                    "Batch %d dropped at least %d rows from before %s",
                    progress.batchId,
                    dropped_count,
                    watermark,
                )

    def read(self) -> DataFrame:
        self._folder.make("")
        return self._spark.read.json(self._folder.path, LATE_ROW_SCHEMA)
