"""Incremental loads for the fleet tables.

Each ``merge_*`` function applies one load. The load ID is committed atomically with the rows, so a repeated load
is skipped and a failed one leaves the table unchanged. Reloading a day that has received more data replaces
that day's previous contribution.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import moments
from eventlake.functions.numbers import hash_bucket
from eventlake.functions.time import start_of_day, utc_date
from eventlake.operators.fleet import drivers, fuel, telemetry
from eventlake.operators.fleet.alarms import is_low_pressure
from eventlake.operators.lookup import Lookup
from eventlake.plans.daily import Load, plan_daily_loads
from eventlake.session import new_work_dir
from eventlake.sources.snapshots import SnapshotTable
from eventlake.sources.tables import scan_table

DRIVER_HISTORY_CUTOVER = datetime.date(2025, 3, 11)
CAR_SHARDS = 4


def merge_into_archive(
    archive: SnapshotTable, messages: DataFrame, load_id: str
) -> None:
    """Append messages not yet in the archive, partitioned by enqueue date. Existing files are not rewritten."""
    if archive.has_load(load_id):
        return
    dated_messages = messages.withColumn(
        "enqueue_date", utc_date(F.timestamp_seconds("enqueued_time"))
    )
    new_messages = dated_messages.dropDuplicates(["message_id"])
    if archive.exists():
        new_messages = new_messages.join(
            archive.read_touched(dated_messages).select("message_id"),
            "message_id",
            "left_anti",
        )
    archive.append(new_messages, load_id)


def run_archive_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Incrementally update the ``archive`` table, one load per landing date, and return it."""
    archive = SnapshotTable(spark, f"{output_dir}/archive", "enqueue_date")
    for load in plan_daily_loads(
        scan_table(spark, data_dir, "fleet_messages"), "landed_at", last_day
    ):
        merge_into_archive(archive, load.rows, load.id)
    return archive.read()


def telemetry_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive and summarize it by enqueue date and partition, including the number of duplicates dropped."""
    archived = telemetry.decode_envelope(
        run_archive_load(spark, data_dir, new_work_dir(spark, "archive"))
    )
    group_keys = ["enqueue_date", "partition_no"]
    summary = archived.groupBy(*group_keys).agg(
        F.count("*").alias("messages"),
        F.zeroifnull(F.sum(F.octet_length("body"))).alias("body_bytes"),
        F.count_if(utc_date("landed_at") > F.col("enqueue_date")).alias(
            "late_messages"
        ),
        F.min("enqueued_at").alias("first_enqueued_at"),
        F.max("enqueued_at").alias("last_enqueued_at"),
    )
    delivered = telemetry.decode_envelope(scan_table(spark, data_dir, "fleet_messages"))
    delivery_counts = (
        delivered.withColumn("enqueue_date", utc_date("enqueued_at"))
        .groupBy(*group_keys)
        .count()
    )
    return summary.join(delivery_counts, group_keys).select(
        *group_keys,
        "messages",
        "body_bytes",
        "late_messages",
        (F.col("count") - F.col("messages")).alias("repeats_dropped"),
        "first_enqueued_at",
        "last_enqueued_at",
    )


def _combine_car_states(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge states per car. ``last_reading`` and ``last_fix`` sort by timestamp and ID, so the max is the latest.

    ``counts`` is keyed by landing date. A day's counts only increase, so the greater of two entries is the newer.
    """

    def merge_counts(acc: Column, counts: Column) -> Column:
        return F.map_zip_with(
            acc, counts, lambda day, left, right: F.greatest(left, right)
        )

    empty_counts = F.create_map().cast(
        "map<date, struct<readings: bigint, alarms: bigint>>"
    )
    states = stored.unionByName(new).groupBy("shard", "car_id")
    return states.agg(
        F.max("last_reading").alias("last_reading"),
        F.max("last_fix").alias("last_fix"),
        F.aggregate(F.collect_list("counts"), empty_counts, merge_counts).alias(
            "counts"
        ),
    )


def merge_car_states(
    table: SnapshotTable, messages: DataFrame, load_id: str, shards: int = CAR_SHARDS
) -> None:
    """Upsert each car's latest reading, last known position and counts. Loads can be applied in any order."""
    readings_with_position = telemetry.with_position(
        telemetry.get_pressure_readings(messages)
    )
    value_columns = [
        "enqueued_at",
        "tire_pressure",
        "fuel_efficiency",
        "position.lat",
        "position.lon",
    ]
    readings = telemetry.deduplicate_messages(
        readings_with_position,
        "car_id",
        utc_date("landed_at").alias("day"),
        *value_columns,
    )
    gps_fix = F.when(
        F.col("lat").isNotNull(), F.struct("enqueued_at", "message_id", "lat", "lon")
    )
    counts = F.struct(
        F.count("*").alias("readings"), F.count_if(is_low_pressure()).alias("alarms")
    )
    states = readings.groupBy(
        hash_bucket(shards, "car_id").alias("shard"), "car_id", "day"
    ).agg(
        F.max(
            F.struct("enqueued_at", "message_id", "tire_pressure", "fuel_efficiency")
        ).alias("last_reading"),
        F.max(gps_fix).alias("last_fix"),
        F.create_map("day", counts).alias("counts"),
    )
    table.merge(states.drop("day"), _combine_car_states, load_id)


def run_car_state_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    last_day: datetime.date | None = None,
    shards: int = CAR_SHARDS,
) -> DataFrame:
    """Incrementally update the ``car_states`` table, one load per landing date, and return one row per car.

    The table is hash-partitioned by ``car_id`` into ``shards`` partitions. That number must not change after creation.
    """

    def sum_daily_counts(field: str) -> Column:
        return F.aggregate(
            F.map_values("counts")[field],
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        ).alias(field)

    table = SnapshotTable(spark, f"{output_dir}/car_states", "shard")
    for load in plan_daily_loads(
        scan_table(spark, data_dir, "fleet_messages"), "landed_at", last_day
    ):
        merge_car_states(table, load.rows, load.id, shards)
    return table.read().select(
        "car_id",
        F.col("last_reading.message_id").alias("last_message_id"),
        F.col("last_reading.enqueued_at").alias("last_seen_at"),
        "last_reading.tire_pressure",
        F.coalesce("last_reading.fuel_efficiency", F.lit(0).cast("float")).alias(
            "fuel_efficiency"
        ),
        F.col("last_fix.lat").alias("latitude"),
        F.col("last_fix.lon").alias("longitude"),
        sum_daily_counts("readings"),
        sum_daily_counts("alarms"),
    )


def car_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily upserts and return each car's latest reading and last known position."""
    return run_car_state_load(spark, data_dir, new_work_dir(spark, "car-states"))


def merge_driver_history(
    table: SnapshotTable, assignments: DataFrame, load_id: str
) -> None:
    """Rebuild and upsert periods for only the cars in this load. Backdated assignments may split or merge periods."""
    if table.has_load(load_id):
        return
    records = assignments.select(*drivers.ASSIGNMENT_COLUMNS)
    if table.exists():
        affected_cars = Lookup(records.select("car_id").distinct(), ["car_id"])
        records = records.unionByName(
            affected_cars.join(table.read().select(*drivers.ASSIGNMENT_COLUMNS))
        )
    updated_history = drivers.mark_periods(records).withColumn(
        "revision", F.lit(table.version())
    )
    table.upsert(updated_history, ["car_id", "assigned_at"], ["revision"], load_id)


def run_driver_history_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Incrementally update the ``driver_history`` table, one load per ``recorded_at`` date, and return its periods."""
    table = SnapshotTable(spark, f"{output_dir}/driver_history")
    for load in plan_daily_loads(
        scan_table(spark, data_dir, "driver_assignments"), "recorded_at", last_day
    ):
        merge_driver_history(table, load.rows, load.id)
    return drivers.driver_periods(table.read())


def driver_history_merge(
    spark: SparkSession, data_dir: str, cutover: datetime.date = DRIVER_HISTORY_CUTOVER
) -> DataFrame:
    """Build each car's driver history from assignments recorded before ``cutover``, then merge in the rest."""
    table = SnapshotTable.in_work_folder(spark, "driver-history")
    assignments = scan_table(spark, data_dir, "driver_assignments")
    is_initial = F.col("recorded_at") < start_of_day(cutover)
    merge_driver_history(table, assignments.where(is_initial), f"before-{cutover}")
    merge_driver_history(table, assignments.where(~is_initial), f"from-{cutover}")
    return drivers.driver_periods(table.read())


def merge_fuel_stats(table: SnapshotTable, load: Load) -> None:
    """Merge one daily load into the stored per-window moments without rereading other days' messages.

    Each window stores one partial aggregate per landing date in ``parts``. There are rarely more than two.
    """
    load_date = F.lit(load.day).cast("date")

    def merge_partial_aggregates(stored: DataFrame, new: DataFrame) -> DataFrame:
        stored_parts, new_parts = (
            df.select("window_date", *fuel.GROUP_KEYS, F.inline("parts"))
            for df in (stored, new)
        )
        windows = (
            stored_parts.where(F.col("load_date") != load_date)
            .union(new_parts)
            .groupBy("window_date", *fuel.GROUP_KEYS)
        )
        return windows.agg(
            F.sum("readings").alias("readings"),
            moments.merge(F.col("moments")).alias("moments"),
            F.count("*").cast("int").alias("loads"),
            F.max("load_date").alias("last_load_date"),
            F.collect_list(F.struct("load_date", "readings", "moments")).alias("parts"),
        )

    readings = fuel.with_window(telemetry.parse_readings(load.rows))
    part_fields = (
        load_date.alias("load_date"),
        F.count("*").alias("readings"),
        moments.of("fuel_efficiency").alias("moments"),
    )
    windows = readings.groupBy(
        utc_date("window_start").alias("window_date"), *fuel.GROUP_KEYS
    )
    table.merge(
        windows.agg(F.array(F.struct(*part_fields)).alias("parts")),
        merge_partial_aggregates,
        load.id,
    )


def run_fuel_stats_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Incrementally update the ``fuel_stats`` table, one load per landing date, and return per-window statistics."""
    table = SnapshotTable(spark, f"{output_dir}/fuel_stats", "window_date")
    for load in plan_daily_loads(
        scan_table(spark, data_dir, "enriched_messages"), "landed_at", last_day
    ):
        merge_fuel_stats(table, load)
    return table.read().select(
        *fuel.GROUP_KEYS,
        "readings",
        moments.mean(F.col("moments")).alias("fuel_avg"),
        moments.stddev(F.col("moments")).alias("fuel_stddev"),
        "loads",
        "last_load_date",
    )


def fuel_stats_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window statistics, merging late-arriving readings into windows that were already published."""
    return run_fuel_stats_load(spark, data_dir, new_work_dir(spark, "fuel-stats"))
