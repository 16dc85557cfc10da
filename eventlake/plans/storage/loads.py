"""Incremental loads for the object inventory across all buckets."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.storage import inventory, notifications
from eventlake.plans.daily import Load, plan_daily_loads
from eventlake.session import materialize, new_work_dir
from eventlake.sources.snapshots import SnapshotTable
from eventlake.sources.tables import scan_table


def merge_inventory(
    inventory_table: SnapshotTable, quarantine_table: SnapshotTable, load: Load
) -> None:
    """Upsert one day of notifications, in any order, and quarantine incomplete records.

    Only that day's changes are written. Deleted objects keep a tombstone, so a late-arriving create event can't
    restore them.
    """
    if inventory_table.has_load(load.id):
        return
    records_df = materialize(
        inventory.validate_records(notifications.decode_requests(load.rows))
    )
    incomplete_df = records_df.where(~F.col("is_complete")).drop(
        "is_complete", "is_creation"
    )
    quarantine_table.replace_partitions(
        incomplete_df.withColumn("load_date", F.lit(load.day).cast("date"))
    )
    changes_df = inventory.get_latest_changes(records_df.where("is_complete"))
    inventory_table.upsert(
        changes_df, inventory.OBJECT_KEY_COLUMNS, inventory.PRECEDENCE, load.id
    )


def run_inventory_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Apply daily loads to the ``inventory`` and ``quarantine`` tables, and return the live objects."""
    inventory_table = SnapshotTable(spark, f"{output_dir}/inventory")
    quarantine_table = SnapshotTable(spark, f"{output_dir}/quarantine", "load_date")
    for load in plan_daily_loads(
        scan_table(spark, data_dir, "storage_notifications"), "received_at", last_day
    ):
        merge_inventory(inventory_table, quarantine_table, load)
    return inventory.filter_live_objects(inventory_table.read())


def object_inventory_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live objects after merging out-of-order create and remove events."""
    return run_inventory_load(spark, data_dir, new_work_dir(spark, "inventory"))
