"""Tests for incremental loads and backfills: idempotency, out-of-order data and failure recovery."""

import dataclasses
import datetime
import json

import pytest
from pyspark.sql import functions as F

from eventlake.functions.time import DAY
from eventlake.models.image import FunctionModel, block_features
from eventlake.operators.fleet.drivers import driver_periods
from eventlake.operators.storage.inventory import filter_live_objects
from eventlake.plans import backfill
from eventlake.plans.daily import Load, plan_daily_loads
from eventlake.plans.fleet import loads
from eventlake.plans.fleet.alarm_job import run_fleet_job
from eventlake.plans.fleet.compaction import run_outlier_compaction
from eventlake.plans.images.loads import run_score_load
from eventlake.plans.storage.loads import merge_inventory, run_inventory_load
from eventlake.sources.snapshots import SnapshotTable
from eventlake.sources.tables import scan_table
from tests.builders import (
    add_model,
    make_assignment,
    make_dataframe,
    make_class_image,
    iso_timestamp_at,
    make_message,
    make_observation,
    record,
    make_request,
    make_stored_object,
    values,
)
from tests.compare import assert_same_rows, run_reference_sql

MONDAY = datetime.date(2025, 3, 10)
TUESDAY = datetime.date(2025, 3, 11)


def test_archive_partitions_late_messages_by_enqueue_date_and_preserves_existing_files(
    spark, output_dir
):
    archive = SnapshotTable(spark, output_dir, "enqueue_date")
    on_time_message = make_message(1)
    late_message = make_message(2, landed=DAY)
    loads.merge_into_archive(
        archive,
        make_dataframe(spark, "fleet_messages", [on_time_message, on_time_message]),
        "monday",
    )
    files_before = set(archive.read().inputFiles())
    for load_id in ("tuesday", "tuesday", "tuesday again"):
        loads.merge_into_archive(
            archive,
            make_dataframe(
                spark,
                "fleet_messages",
                [on_time_message, late_message, make_message(3, DAY)],
            ),
            load_id,
        )
    assert values(archive.read(), "message_id", "enqueue_date") == [
        (1, MONDAY),
        (2, MONDAY),
        (3, TUESDAY),
    ]
    assert files_before < set(archive.read().inputFiles())


def test_car_state_upsert_is_idempotent_and_order_independent(
    spark, odd_dir, output_dir
):
    table = SnapshotTable(spark, f"{output_dir}/car_states", "shard")
    for load in reversed(
        plan_daily_loads(scan_table(spark, odd_dir, "fleet_messages"), "landed_at")
    ):
        loads.merge_car_states(table, load.rows, f"earlier {load.id}")
    assert_same_rows(
        loads.run_car_state_load(spark, odd_dir, output_dir),
        run_reference_sql(odd_dir, "car_state_upsert"),
    )


def test_backdated_assignments_split_and_merge_validity_periods(
    spark, tables, output_dir
):
    initial_assignments = [
        make_assignment(1, 0, 100),
        make_assignment(2, 20, 100),
        make_assignment(3, 30, 200),
        make_assignment(4, 0, 5, "other"),
    ]
    loads.run_driver_history_load(
        spark, tables.add("driver_assignments", initial_assignments).path, output_dir
    )
    tables.add(
        "driver_assignments",
        [
            make_assignment(5, 10, None, recorded=DAY),
            make_assignment(6, 30, 100, recorded=DAY),
        ],
    )
    loads.run_driver_history_load(spark, tables.path, output_dir)
    periods_df = driver_periods(
        SnapshotTable(spark, f"{output_dir}/driver_history").read()
    )
    assert values(periods_df, "car_id", "valid_from", "valid_to", "driver_id") == [
        ("7", 0, 10, 100),
        ("7", 10, 20, None),
        ("7", 20, None, 100),
        ("other", 0, None, 5),
    ]


def test_late_reading_updates_published_window_exactly_once(spark, tables, output_dir):
    tables.add(
        "enriched_messages", [make_message(1, fuel=10), make_message(2, fuel=20)]
    )
    assert values(
        loads.run_fuel_stats_load(spark, tables.path, output_dir), "fuel_avg"
    ) == [15]
    tables.add(
        "enriched_messages",
        [make_message(3, fuel=30, landed=DAY), make_message(4, fuel=None, landed=DAY)],
    )
    for _ in range(2):
        stats_df = loads.run_fuel_stats_load(spark, tables.path, output_dir)
        columns = ["readings", "fuel_avg", "fuel_stddev", "loads", "last_load_date"]
        assert values(stats_df, *columns) == [(4, 20, 10, 2, TUESDAY)]


def test_last_day_defers_incomplete_day_to_next_run(spark, tables, output_dir):
    tables.add(
        "enriched_messages",
        [make_message(1, landed=DAY - 0.001), make_message(2, landed=DAY)],
    )
    assert values(
        loads.run_fuel_stats_load(spark, tables.path, output_dir, last_day=MONDAY),
        "readings",
    ) == [1]
    tables.add("enriched_messages", [make_message(3, landed=DAY + 1)])
    assert values(
        loads.run_fuel_stats_load(spark, tables.path, output_dir, last_day=TUESDAY),
        "readings",
    ) == [3]


def test_late_create_event_does_not_restore_deleted_object(spark, output_dir):
    inventory = SnapshotTable(spark, f"{output_dir}/a")
    quarantine = SnapshotTable(spark, f"{output_dir}/b", "load_date")
    delete_request = make_request(1, record("gone", "0A", name="ObjectRemoved:Delete"))
    create_request = make_request(
        2, record("gone", "9"), record("kept"), record("odd", "not hex")
    )
    for day, row in (
        (MONDAY, delete_request),
        (TUESDAY, create_request),
        (TUESDAY, create_request),
    ):
        merge_inventory(
            inventory,
            quarantine,
            Load(day, make_dataframe(spark, "storage_notifications", [row]), str(day)),
        )
    assert values(filter_live_objects(inventory.read()), "object_key") == ["kept"]
    assert values(quarantine.read(), "object_key") == ["odd"]


def test_score_load_deduplicates_content_before_scoring(spark, tables, output_dir):
    scored_count = spark.sparkContext.accumulator(0)

    def predict(features):
        scored_count.add(len(features))
        return features

    monday_objects = [
        make_stored_object("a", make_class_image(1)),
        make_stored_object("b", make_class_image(1)),
        make_stored_object("c", None),
    ]
    tables.add(
        "stored_objects",
        [
            *monday_objects,
            make_stored_object("d", make_class_image(1), DAY),
            make_stored_object("e", make_class_image(2), DAY),
        ],
    )
    for _ in range(2):
        scores_df = run_score_load(
            spark,
            tables.path,
            output_dir,
            lambda: FunctionModel(block_features, predict),
        )
        assert values(scores_df, "best_class", "objects", "first_load_date") == [
            (1, 3, MONDAY),
            (2, 1, TUESDAY),
        ]
    assert scored_count.value == 2


def test_compaction_keeps_latest_run_per_message(spark, tmp_path, output_dir):
    for dir_name, message_ids in (("999", [1, 2]), ("1000", [2]), ("checkpoints", [3])):
        (tmp_path / "runs" / dir_name).mkdir(parents=True)
        rows = (
            {
                "message_id": message_id,
                "enqueued_at": iso_timestamp_at(0),
                "weather_condition": dir_name,
            }
            for message_id in message_ids
        )
        (tmp_path / "runs" / dir_name / "part.json").write_text(
            "\n".join(map(json.dumps, rows))
        )
    compacted_df = run_outlier_compaction(spark, str(tmp_path / "runs"), output_dir)
    assert values(compacted_df, "message_id", "run_no", "weather_condition") == [
        (1, 1, "999"),
        (2, 2, "1000"),
    ]


def test_fleet_job_accepts_parameters_and_overwrites_output_on_rerun(
    spark, tables, output_dir
):
    rows = [make_message(1, 0, fuel=10), make_message(2, 15, fuel=30)]
    rows += [make_message(3, pressure=2.2, position=("", "")), make_message(4, body="")]
    tables.add("fleet_messages", rows).add(
        "weather_observations", [make_observation(1, 0)]
    )
    tables.add("driver_assignments", [make_assignment(1, 0, 100)])
    alarms_df = run_fleet_job(
        spark, tables.path, output_dir, threshold=2.3, window_seconds=60
    )
    assert values(alarms_df, "message_id", "alarm_type") == [
        (1, "LowFuelEfficiency"),
        (3, "LowTirePressue"),
    ]
    assert run_fleet_job(spark, tables.path, output_dir).isEmpty()
    enriched_df, rejected_df = (
        SnapshotTable(spark, f"{output_dir}/{name}").read()
        for name in ("enriched", "rejects")
    )
    assert values(enriched_df, "message_id", "driver_id", "weather_condition") == [
        (1, 100, "rain"),
        (2, 100, "rain"),
    ]
    assert values(rejected_df, "reason", "body") == [
        ("bad_body", b""),
        ("no_position", rows[2]["body"]),
    ]


def test_backfill_reprocesses_only_days_with_new_rows_or_forced_rerun(
    spark, tables, output_dir, monkeypatch
):
    def run_storage_backfill(**options):
        ledger_df = backfill.run_backfill(
            spark, tables.path, output_dir, ["storage"], **options
        )
        return values(ledger_df, "run_date", "inputs")

    def fail_on_tuesday(requests_df):
        outcome = F.when(
            F.col("request_id") == 2, F.raise_error("power cut")
        ).otherwise("change")
        return requests_df.select(outcome.alias("outcome"))

    tables.add(
        "storage_notifications",
        [make_request(1, record()), make_request(2, record(), second=DAY)],
    )
    failing_job = dataclasses.replace(
        backfill.JOBS["storage"], prepare=lambda spark, data_dir: fail_on_tuesday
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setitem(backfill.JOBS, "storage", failing_job)
        run_storage_backfill()
    assert run_storage_backfill(last_day=MONDAY) == [(MONDAY, 1)]

    def list_data_files() -> set:
        return set(SnapshotTable(spark, f"{output_dir}/storage").read().inputFiles())

    monday_files = list_data_files()
    tables.add("storage_notifications", [make_request(4, record(), second=DAY)])
    assert (
        run_storage_backfill() == [(MONDAY, 1), (TUESDAY, 2)]
        and monday_files < list_data_files()
    )
    tuesday_files = list_data_files() - monday_files
    tables.add("storage_notifications", [make_request(3, record())])
    assert (
        run_storage_backfill() == [(MONDAY, 2), (TUESDAY, 2)]
        and tuesday_files < list_data_files()
    )
    files_before = list_data_files()
    tables.add("storage_notifications", [make_request(5, record(), second=DAY)])
    assert run_storage_backfill(first_day=MONDAY, last_day=MONDAY, rerun=True) == [
        (MONDAY, 2),
        (TUESDAY, 2),
    ]
    assert list_data_files() & files_before == tuesday_files
    assert values(
        SnapshotTable(spark, f"{output_dir}/storage").read(), "request_id"
    ) == [1, 2, 3, 4]


# Job -> (source table, first batch, second batch with more rows for a loaded day, expected values by column).
INCREMENTAL_LOAD_CASES = {
    loads.run_archive_load: (
        "fleet_messages",
        [make_message(1)],
        [make_message(1), make_message(2), make_message(3, DAY)],
        {"message_id": [1, 2, 3]},
    ),
    loads.run_car_state_load: (
        "fleet_messages",
        [make_message(1, pressure=1)],
        [
            make_message(1, pressure=1),
            make_message(2, pressure=1),
            make_message(3, DAY),
        ],
        {"readings": [3], "alarms": [2], "last_message_id": [3]},
    ),
    loads.run_driver_history_load: (
        "driver_assignments",
        [make_assignment(1, 0, 100)],
        [make_assignment(2, 10, 200), make_assignment(3, 20, 300, recorded=DAY)],
        {"driver_id": [100, 200, 300], "valid_to": [None, 10, 20]},
    ),
    loads.run_fuel_stats_load: (
        "enriched_messages",
        [make_message(1, fuel=10)],
        [make_message(2, fuel=20), make_message(3, fuel=30, landed=DAY)],
        {"readings": [3], "fuel_avg": [20], "loads": [2]},
    ),
    run_inventory_load: (
        "storage_notifications",
        [make_request(1, record("a"))],
        [make_request(2, record("b")), make_request(3, record("c"), second=DAY)],
        {"object_key": ["a", "b", "c"]},
    ),
    run_score_load: (
        "stored_objects",
        [
            make_stored_object("a", make_class_image(1)),
            make_stored_object("b", make_class_image(2), DAY),
        ],
        [
            make_stored_object("c", make_class_image(1)),
            make_stored_object("d", make_class_image(2)),
            make_stored_object("e", make_class_image(3)),
        ],
        {
            "best_class": [1, 2, 3],
            "objects": [1, 2, 2],
            "first_load_date": [MONDAY] * 3,
        },
    ),
}


@pytest.mark.parametrize("job", INCREMENTAL_LOAD_CASES)
def test_incremental_load_ingests_new_rows_for_already_loaded_day(
    spark, tables, output_dir, job
):
    source_table, first_batch, second_batch, expected = INCREMENTAL_LOAD_CASES[job]
    job(spark, add_model(tables).add(source_table, first_batch).path, output_dir)
    result_df = job(spark, tables.add(source_table, second_batch).path, output_dir)
    assert {column: values(result_df, column) for column in expected} == expected


def new_object(number: int, second: int) -> dict:
    return make_request(number, record(str(number)), second=second)


def new_car(number: int, second: int) -> dict:
    return make_assignment(number, 0, 100, str(number), second)


@pytest.mark.parametrize(
    ("job", "name", "table", "row"),
    [
        (run_inventory_load, "inventory", "storage_notifications", new_object),
        (
            loads.run_driver_history_load,
            "driver_history",
            "driver_assignments",
            new_car,
        ),
    ],
)
def test_single_record_load_writes_only_one_row(
    spark, tables, output_dir, job, name, table, row
):
    job(spark, tables.add(table, [row(i, 0) for i in range(200)]).path, output_dir)
    files_before = set(SnapshotTable(spark, f"{output_dir}/{name}").read().inputFiles())
    assert (
        job(spark, tables.add(table, [row(200, DAY)]).path, output_dir).count() == 201
    )
    files_after = set(SnapshotTable(spark, f"{output_dir}/{name}").read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )
