"""Fuel alarms evaluated per arrival-time window, independent of micro-batch boundaries.

An *arrival batch* holds the readings that landed in one window. The latest window is buffered until a later one
starts or a backlog run ends. Late rows cause their window to be re-evaluated: new alarms go to the ``alarms``
topic, and a published alarm that no longer applies, or whose mean has changed, gets an entry in
``corrections``. Each message is published as an alarm at most once.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import period_start
from eventlake.operators.fleet import alarms, fuel, telemetry
from eventlake.sources.files import Folder
from eventlake.sources.topics import TopicLog
from eventlake.streaming.runtime import RunningJob, StreamRun

CORRECTIONS_TOPIC = "corrections"
# A correction with a null ``fuel_avg`` retracts its alarm. The highest revision per message takes precedence.
ALARM_SCHEMA = (
    "message_id bigint, batch_start timestamp, car_id int, alarm_type string, weather_condition string, "
    "fuel_efficiency float, fuel_avg double, revision bigint"
)

_READING_COLUMNS = (
    "message_id",
    "enqueued_at",
    "batch_start",
    "car_id",
    "weather_condition",
    "fuel_efficiency",
)
_MIN_EPOCH_SECONDS = -(1 << 62)


class _FuelAlarmProcessor:
    """Stores each micro-batch's readings and high-water mark (the latest window start so far, in epoch seconds).

    High-water marks never decrease, so scanning back from the latest batch finds all that may contain a window.
    Batch ``n`` publishes revision ``2n``; the end of a backlog run after it publishes revision ``2n + 1``.
    """

    def __init__(self, spark: SparkSession, run: StreamRun, schema: str):
        self._schema = schema
        self._output = TopicLog(spark, run.folder)
        self._arrivals = TopicLog(spark, f"{run.state_folder}/arrivals")
        self._marks = Folder(spark, f"{run.state_folder}/arrivals/marks")
        self._expects_more = bool(run.interval or run.max_input_files or run.broker)

    def take(self, readings: DataFrame, batch_name: str) -> None:
        batch_id = int(batch_name.rpartition("-")[2])
        self._arrivals.publish(
            readings.withColumn("topic", F.lit("readings")), str(batch_id)
        )
        window_start = F.unix_seconds("batch_start")
        bounds = (
            self._readings([batch_id])
            .agg(F.min(window_start), F.max(window_start))
            .first()
        )
        starts = [
            start
            for start in (*bounds, self._newest(batch_id - 1))
            if start not in (None, _MIN_EPOCH_SECONDS)
        ]
        self._marks.publish_text(
            str(batch_id), str(max(starts, default=_MIN_EPOCH_SECONDS))
        )
        if starts:
            revision = 2 * batch_id + (not self._expects_more)
            self._judge(revision, min(starts), max(starts) - self._expects_more)

    def flush(self) -> None:
        """Evaluate the buffered window."""
        batch_id = max(
            (int(name) for name in self._marks.names() if name.isdecimal()), default=-1
        )
        if (high_water_mark := self._newest(batch_id)) != _MIN_EPOCH_SECONDS:
            self._judge(2 * batch_id + 1, high_water_mark, high_water_mark)

    def current_alarms(self) -> DataFrame:
        published = self._output.read(alarms.ALARMS, ALARM_SCHEMA)
        if self._output.has_topic(CORRECTIONS_TOPIC):
            published = _get_latest_entries(
                published.union(self._output.read(CORRECTIONS_TOPIC, ALARM_SCHEMA))
            )
        return published.dropna(subset="fuel_avg").drop("revision")

    def _newest(self, batch_id: int) -> int:
        return (
            int(self._marks.read_text(str(batch_id)))
            if batch_id >= 0
            else _MIN_EPOCH_SECONDS
        )

    def _readings(self, batch_ids: list[int]) -> DataFrame:
        return self._arrivals.read_batches(
            "readings", self._schema, map(str, batch_ids)
        )

    def _judge(self, revision: int, min_start: int, max_start: int) -> None:
        """Publish new alarms and corrections for windows starting in ``[min_start, max_start]`` (epoch seconds)."""
        batch_name = f"revision-{revision}"
        if min_start > max_start or self._output.finish_batch(batch_name):
            return
        batch_ids = list(
            itertools.takewhile(
                lambda i: self._newest(i) >= min_start, range(revision // 2, -1, -1)
            )
        )
        in_range = F.unix_seconds("batch_start").between(min_start, max_start)
        # One-second windows over batch_start keep arrival batches separate, whatever their duration.
        evaluated = fuel.with_window_stats(
            self._readings(batch_ids).where(in_range), 1, "batch_start"
        )
        evaluated = evaluated.select(
            *_READING_COLUMNS,
            F.when(fuel.deviates_from_mean("below"), F.col("fuel_avg")).alias(
                "fuel_avg"
            ),
        )

        prior_revisions = [f"revision-{i}" for i in range(2 * batch_ids[-1], revision)]
        sent_alarms, corrections = (
            self._output.read_batches(t, ALARM_SCHEMA, prior_revisions)
            for t in (alarms.ALARMS, CORRECTIONS_TOPIC)
        )
        published = _get_latest_entries(
            sent_alarms.union(corrections).where(in_range)
        ).select("message_id", F.struct("fuel_avg").alias("sent"))
        changes = evaluated.join(published, "message_id", "left").where(
            ~F.col("fuel_avg").eqNullSafe(F.col("sent.fuel_avg"))
        )
        topic = F.when(F.col("sent").isNull(), alarms.ALARMS).otherwise(
            CORRECTIONS_TOPIC
        )
        metadata = {
            "topic": topic,
            "alarm_type": F.lit(alarms.LOW_FUEL),
            "revision": F.lit(revision).cast("bigint"),
        }
        messages = telemetry.encode_messages(
            changes.withColumns(metadata), alarms.alarm_json()
        )
        self._output.publish(messages.drop("sent", "enqueued_at"), batch_name)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*entries.columns), "revision")
    return entries.groupBy("message_id").agg(latest.alias("latest")).select("latest.*")


def microbatch_fuel_alarms(
    readings: DataFrame, run: StreamRun, batch_seconds: int = 10
) -> RunningJob:
    """Publish an alarm for each reading below the mean for its weather condition and arrival window.

    The job outputs the alarms with corrections applied, independent of micro-batch boundaries and restarts.
    """
    arrivals = fuel.filter_comparable(readings).withColumn(
        "batch_start", period_start("landed_at", batch_seconds)
    )
    arrivals = arrivals.select(*_READING_COLUMNS)
    processor = _FuelAlarmProcessor(readings.sparkSession, run, arrivals.schema.toDDL())

    def finalize() -> RunningJob:
        if not run.interval:
            processor.flush()
        return RunningJob(run, (), processor.current_alarms)

    return run.chain(run.for_each_batch(arrivals, processor.take), finalize)


def start_fuel_batch_alarms(
    spark: SparkSession, data_dir: str, run: StreamRun
) -> RunningJob:
    """Publish each arrival batch's fuel alarms to the ``alarms`` topic."""
    return microbatch_fuel_alarms(
        telemetry.parse_readings(run.read(spark, data_dir, "enriched_messages")), run
    )


def fuel_batch_alarms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuel alarms evaluated over ten-second arrival windows, including late readings."""
    return start_fuel_batch_alarms(
        spark, data_dir, StreamRun.backlog(spark, "fuel-batch-alarms")
    ).finish()
