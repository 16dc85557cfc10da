"""Lifecycle management for streaming queries: start, resume and stop."""

import contextlib
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlake.session import is_local, new_work_dir
from eventlake.sources.messages import Endpoint, read_messages
from eventlake.sources.tables import stream_table
from eventlake.streaming.late_rows import LateRowLog

TRIGGER_INTERVAL = "10 seconds"
LATENESS_SECONDS = 60
MAX_FILES_PER_BATCH = 8

# Receives a micro-batch and its name. After a failure it is retried with the same batch and name.
BatchHandler = Callable[[DataFrame, str], None]

# Spark retains progress for a query's last 100 batches, so this interval misses none if batches take at least 100 ms.
_REPORT_SECONDS = 10
_TELEMETRY_TABLES = ("fleet_messages", "enriched_messages")

# Applied unless set on the session. RocksDB keeps state off-heap, since a backlog's state won't fit on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_DISABLE_STATE_ROW_COUNTS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}
_QUERY_START_LOCK = threading.Lock()


@contextlib.contextmanager
def _apply_state_defaults(
    spark: SparkSession, job_defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the default Spark settings while a query starts. The query keeps its own copy of them."""
    defaults = {**STATE_DEFAULTS, **job_defaults}
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is too many for a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class RunningJob:
    """A started job's queries, ordered upstream first, and a function that reads its output."""

    run: "StreamRun"
    queries: tuple[StreamingQuery, ...]
    read_output: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the job to terminate and return its output. If a query fails, stop all queries and re-raise.

        Dropped late rows are reported to the run's ``late_rows`` periodically and on shutdown.
        """
        last_report_time = time.monotonic()
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                if time.monotonic() - last_report_time > _REPORT_SECONDS:
                    last_report_time = time.monotonic()
                    self._report_late_rows()
        finally:
            self.stop()
        return self.read_output()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
        self._report_late_rows()

    def _report_late_rows(self) -> None:
        for query in self.queries:
            self.run.late_rows(SparkSession.active()).record(query)


@dataclass(frozen=True)
class StreamRun:
    """A single run of a streaming job, writing its output to ``<root>/<run_id>``.

    Reusing a ``run_id`` resumes from its checkpoint. A new one starts with fresh state and deletes nothing.
    Without an ``interval`` the job processes the available input and stops. ``max_input_files`` limits the batch size.
    With a ``broker``, telemetry is read from the broker instead of its table, using the broker's own rate limit.
    """

    root: str
    run_id: str
    interval: str | None = TRIGGER_INTERVAL
    max_input_files: int | None = None
    broker: Endpoint | None = None
    job_defaults: Mapping[str, str] = field(default_factory=dict, compare=False)

    @classmethod
    def new(cls, root: str, **settings) -> "StreamRun":
        """Create a run whose id is the current Unix timestamp in seconds."""
        return cls(root, str(int(time.time())), **settings)

    @classmethod
    def backlog(cls, spark: SparkSession, name: str) -> "StreamRun":
        """Create a run in the cluster's shared folder that processes all available input as one batch."""
        return cls.new(new_work_dir(spark, name), interval=None)

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.run_id}"

    @property
    def state_folder(self) -> str:
        return f"{self.root}/checkpoints/{self.run_id}"

    def with_defaults(self, settings: Mapping[str, str]) -> "StreamRun":
        """Return a copy of this run whose queries start with these Spark settings, unless they are already set."""
        return replace(self, job_defaults={**settings, **self.job_defaults})

    def counting_state_only_live(self) -> "StreamRun":
        """Return this run with state row counting disabled if it is a backlog run, so ``numRowsTotal`` reports 0.

        That metric makes RocksDB look up each key before a write or delete, which is expensive for a job with state
        per input row. A live run keeps the metric, and recounts when it resumes from a backlog run.
        """
        return self if self.interval else self.with_defaults(_DISABLE_STATE_ROW_COUNTS)

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read one of the job's inputs as a stream."""
        if self.broker and table in _TELEMETRY_TABLES:
            return read_messages(spark, self.broker)
        return stream_table(spark, data_dir, table, self.max_input_files)

    def read_timed(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read an input stream for a job that uses event-time windows.

        Stored files aren't ordered by event time, so an early batch could advance the watermark past a later batch's
        rows. A backlog run therefore ignores rate limits and reads everything as one batch. A live run respects them.
        """
        if self.interval:
            return self.read(spark, data_dir, table)
        uncapped_run = replace(
            self, max_input_files=None, broker=self.broker and self.broker.uncapped()
        )
        return uncapped_run.read(spark, data_dir, table)

    def late_rows(self, spark: SparkSession) -> LateRowLog:
        """Return the log of batches in which this run dropped late rows."""
        return LateRowLog(spark, f"{self.state_folder}/late-rows")

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, stage: str = "main"
    ) -> StreamingQuery:
        """Start ``writer`` with this run's trigger and the stage's checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.state_folder}/{stage}"
        with _QUERY_START_LOCK, _apply_state_defaults(spark, self.job_defaults):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint)
                .start()
            )

    def write_parquet(self, stream: DataFrame, stage: str = "main") -> RunningJob:
        """Append each row exactly once to the Parquet folder ``<folder>/<stage>``."""
        return self._append(stream, "parquet", f"{self.folder}/{stage}", stage)

    def write_json(
        self, stream: DataFrame, max_files: int | None = MAX_FILES_PER_BATCH
    ) -> RunningJob:
        """Append each row exactly once to the run's folder as JSON, in at most ``max_files`` files per batch if set."""
        # Use repartition because coalesce would also limit the stateful stage to that many tasks.
        return self._append(
            stream.repartition(max_files) if max_files else stream,
            "json",
            self.folder,
            "main",
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_handler: BatchHandler,
        stage: str = "main",
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_handler(batch, batch_name)`` for each micro-batch. A replayed batch keeps the same name."""
        writer = stream.writeStream.outputMode(mode).foreachBatch(
            lambda batch, batch_id: batch_handler(batch, f"{stage}-{batch_id}")
        )
        return self.start(stream.sparkSession, writer, stage)

    def chain(
        self, upstream: StreamingQuery, start_downstream: Callable[[], RunningJob]
    ) -> RunningJob:
        """Start a stage that reads ``upstream``'s output: concurrently in a live run, sequentially in a backlog run."""
        try:
            if not self.interval:
                upstream.awaitTermination()
            downstream = start_downstream()
        except BaseException:
            upstream.stop()
            raise
        return RunningJob(self, (upstream, *downstream.queries), downstream.read_output)

    def _append(
        self, stream: DataFrame, file_format: str, path: str, stage: str
    ) -> RunningJob:
        spark = stream.sparkSession
        query = self.start(
            spark, stream.writeStream.format(file_format).option("path", path), stage
        )
        return RunningJob(
            self,
            (query,),
            lambda: spark.read.load(path, file_format, stream.schema.toDDL()),
        )


def with_period_watermark(
    stream: DataFrame,
    period_column: str,
    period_seconds: int,
    lateness_seconds: int | None,
    periods_ahead: int = 0,
) -> DataFrame:
    """Set the watermark on each row's period start, so that aggregations and joins on it can evict their state.

    A period closes once event time is ``lateness_seconds`` past its end. Pass ``None`` if each batch is complete,
    as with a stored backlog: all its periods close immediately, including the last. If rows are also replicated into
    later periods, set ``periods_ahead`` to the number of those periods so that the copies don't close periods early.
    """
    delay_seconds = (
        0
        if lateness_seconds is None
        else (1 + periods_ahead) * period_seconds + lateness_seconds
    )
    return stream.withWatermark(period_column, f"{delay_seconds} seconds")
