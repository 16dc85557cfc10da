"""Erase driver data from the stored fleet tables: delete messages and alarms, and null the ID on assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.fleet import telemetry
from eventlake.operators.fleet.drivers import enrich_driver
from eventlake.operators.lookup import Lookup
from eventlake.plans.fleet.alarm_job import build_fleet_outputs, load_weather_history
from eventlake.session import materialize, new_work_dir, create_small_dataframe
from eventlake.sources.snapshots import SnapshotTable
from eventlake.sources.tables import read_table, scan_table

_REMOVED_COUNT_COLUMNS = ("messages_removed", "alarms_removed")
_REMAINING_COUNT_COLUMNS = ("messages_left", "alarms_left", "assignments_left")


class FleetStore:
    """Fleet tables containing personal data, stored with their erasure receipt under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.messages, self.alarms, self.assignments, self.receipt, self._removals = (
            SnapshotTable(spark, f"{folder}/{name}")
            for name in ("messages", "alarms", "assignments", "receipt", "removals")
        )

    def fill(self, spark: SparkSession, data_dir: str) -> None:
        """Write the deduplicated messages with their decoded ``car_id``, then the alarms, then the assignments."""
        messages = read_table(spark, data_dir, "fleet_messages")
        assignments = scan_table(spark, data_dir, "driver_assignments")
        decoded = telemetry.decode_telemetry(messages).select(
            *messages.columns, "car_id"
        )
        self.messages.replace(decoded.dropDuplicates(["message_id"]))
        self.alarms.replace(
            build_fleet_outputs(
                messages, load_weather_history(spark, data_dir), assignments
            ).alarms
        )
        self.assignments.replace(assignments)

    def erase(self, drivers: DataFrame) -> DataFrame:
        """Erase each ``driver_id`` in ``drivers`` and return a receipt of removed and remaining row counts per driver.

        Removal counts are persisted first. Assignments are anonymized last because they map messages to
        drivers. An interrupted erasure can therefore be retried and produces the same receipt. Tables with
        no rows for these drivers are not rewritten.
        """
        erasure_lookup = Lookup(
            drivers.select("driver_id", F.lit(True).alias("erased"))
            .dropna()
            .distinct(),
            ["driver_id"],
        )
        driver_counts = materialize(
            erasure_lookup.table.join(self._row_counts(), "driver_id", "left").fillna(0)
        )
        removals = driver_counts.select(
            "driver_id",
            "erased",
            *(
                F.col(old).alias(new)
                for old, new in zip(_REMAINING_COUNT_COLUMNS, _REMOVED_COUNT_COLUMNS)
            ),
        )
        if self._removals.exists():
            removals = removals.union(self._removals.read())
        self._removals.replace(
            removals.groupBy("driver_id", "erased").agg(
                *(F.max(name).alias(name) for name in _REMOVED_COUNT_COLUMNS)
            )
        )

        message_count, alarm_count, assignment_count = driver_counts.agg(
            *map(F.sum, _REMAINING_COUNT_COLUMNS)
        ).first()
        is_retained = F.col("erased").isNull()
        if message_count:
            flagged_messages = erasure_lookup.join(
                self._messages_with_driver(*self.messages.read().columns), "left"
            )
            self.messages.replace(
                flagged_messages.where(is_retained).drop("driver_id", "erased")
            )
        if alarm_count:
            self.alarms.replace(
                erasure_lookup.join(self.alarms.read(), "left")
                .where(is_retained)
                .drop("erased")
            )
        if assignment_count:
            flagged_assignments = erasure_lookup.join(self.assignments.read(), "left")
            self.assignments.replace(
                flagged_assignments.withColumn(
                    "driver_id", F.when(is_retained, F.col("driver_id"))
                ).drop("erased")
            )
        for table in self._personal_tables():
            table.discard_own_superseded()
        return self._write_receipt()

    def superseded_folders(self) -> list[str]:
        """List superseded snapshots from earlier runs. They may contain erased rows until their owner deletes them."""
        return [
            folder
            for table in self._personal_tables()
            for folder in table.unused_folders()
        ]

    def _personal_tables(self) -> tuple[SnapshotTable, ...]:
        return self.messages, self.alarms, self.assignments

    def _messages_with_driver(self, *columns: str) -> DataFrame:
        messages = self.messages.read().select(
            *dict.fromkeys([*columns, "message_id", "car_id", "enqueued_time"])
        )
        enriched = enrich_driver(
            telemetry.decode_envelope(messages.dropna(subset="car_id")),
            self.assignments.read(),
        )
        missing_car_id = messages.where(F.col("car_id").isNull())
        return enriched.unionByName(missing_car_id, allowMissingColumns=True).select(
            *columns, "driver_id"
        )

    def _row_counts(self) -> DataFrame:
        """Count the current rows per driver in each table. Unattributed rows are counted under a null ``driver_id``."""
        messages, alarms, assignments = (
            df.select("driver_id", F.lit(name).alias("count"))
            for name, df in zip(
                _REMAINING_COUNT_COLUMNS,
                (
                    self._messages_with_driver(),
                    self.alarms.read(),
                    self.assignments.read(),
                ),
            )
        )
        null_driver_placeholder = create_small_dataframe(
            messages.sparkSession, [(None, "")], "driver_id bigint, count string"
        )
        combined = (
            messages.union(alarms).union(assignments).union(null_driver_placeholder)
        )
        return combined.groupBy("driver_id").agg(
            *(
                F.count_if(F.col("count") == name).alias(name)
                for name in _REMAINING_COUNT_COLUMNS
            )
        )

    def _write_receipt(self) -> DataFrame:
        counts = self._removals.read().join(self._row_counts(), "driver_id", "full")
        return self.receipt.replace(
            counts.fillna(
                {
                    "erased": False,
                    **dict.fromkeys(
                        _REMOVED_COUNT_COLUMNS + _REMAINING_COUNT_COLUMNS, 0
                    ),
                }
            )
        )


def find_former_drivers(assignments: DataFrame) -> DataFrame:
    """Return the drivers who do not appear in any car's latest assignment."""
    current_driver = F.max_by(
        "driver_id", F.struct("assigned_at", "assignment_id")
    ).alias("driver_id")
    all_drivers = assignments.select("driver_id").dropna().distinct()
    return all_drivers.join(
        assignments.groupBy("car_id").agg(current_driver), "driver_id", "left_anti"
    )


def run_driver_erasure(
    spark: SparkSession, data_dir: str, output_dir: str, drivers_path: str | None = None
) -> DataFrame:
    """Erase drivers from the fleet tables under ``output_dir``, populating the tables first if they don't exist.

    ``drivers_path`` points to a Parquet table of ``driver_id`` values; by default, all former drivers are erased.
    Superseded snapshots written by this run are deleted. Those from earlier runs are never modified: they are
    listed in the ``superseded_folders`` table, and the erasure is complete once they have been deleted.
    """
    store = FleetStore(spark, output_dir)
    if not store.assignments.exists():
        store.fill(spark, data_dir)
    receipt = store.erase(
        spark.read.parquet(drivers_path)
        if drivers_path
        else find_former_drivers(store.assignments.read())
    )
    superseded_folders = create_small_dataframe(
        spark, [(folder,) for folder in store.superseded_folders()], "folder string"
    )
    SnapshotTable(spark, f"{output_dir}/superseded_folders").replace(superseded_folders)
    return receipt


def driver_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase all former drivers and return per-driver counts of removed messages, removed alarms and remaining rows."""
    return run_driver_erasure(spark, data_dir, new_work_dir(spark, "driver-erasure"))
