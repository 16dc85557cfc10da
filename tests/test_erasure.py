"""Tests that erasure deletes the requested drivers' rows from every data file and preserves all other rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventlake.plans.fleet.erasure import (
    FleetStore,
    find_former_drivers,
    run_driver_erasure,
)
from eventlake.sources.snapshots import SnapshotTable
from tests.builders import make_assignment, make_message, values

EXPECTED_RECEIPT = [
    (None, False, 0, 0, 2, 1, 1),
    (1, False, 0, 0, 1, 0, 2),
    (2, True, 2, 2, 0, 0, 0),
    (3, False, 0, 0, 1, 0, 1),
]


@pytest.fixture
def store(spark, tables, output_dir) -> FleetStore:
    """Build a store where car 7 is assigned to drivers 1, 2 and 3 in turn.

    Driver 1 still has another car, so only driver 2 is a former driver.
    """
    alarm_message = make_message(3, 25, pressure=1)
    malformed_message = make_message(5, 26, body="made up and not JSON")
    tables.add(
        "fleet_messages",
        [
            make_message(1, pressure=1),
            make_message(2, 15),
            alarm_message,
            alarm_message,
            make_message(4, 26),
            malformed_message,
        ],
    )
    tables.add("fleet_messages", [make_message(6, 35)])
    tables.add(
        "driver_assignments",
        [
            *(make_assignment(i, 10 * i, i) for i in (1, 2, 3)),
            make_assignment(4, 0, 1, "8"),
        ],
    )
    fleet_store = FleetStore(spark, output_dir)
    fleet_store.fill(spark, tables.path)
    return fleet_store


def read_distinct_parquet_values(directory: str, column: str) -> set:
    files = Path(directory).rglob("part-*.parquet")
    return {
        value
        for file in files
        for value in pq.ParquetFile(file).read([column])[column].to_pylist()
    }


def test_retry_completes_interrupted_erasure_and_purges_data_files(
    store, output_dir, monkeypatch
):
    def fail_replace(df):
        raise OSError("power cut")

    drivers_df = store.assignments.read().sparkSession.createDataFrame(
        [(2,), (2,), (None,)], "driver_id bigint"
    )
    assert values(find_former_drivers(store.assignments.read()), "driver_id") == [2]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(store.alarms, "replace", fail_replace)
        store.erase(drivers_df)

    for _ in range(2):
        receipt_df = store.erase(drivers_df)
        assert values(receipt_df, *receipt_df.columns) == EXPECTED_RECEIPT
        assert [
            table.version()
            for table in (store.messages, store.alarms, store.assignments)
        ] == [2, 2, 2]
    assert read_distinct_parquet_values(f"{output_dir}/messages", "message_id") == {
        1,
        2,
        5,
        6,
    }
    assert read_distinct_parquet_values(f"{output_dir}/alarms", "message_id") == {1}
    assert read_distinct_parquet_values(f"{output_dir}/assignments", "driver_id") == {
        None,
        1,
        3,
    }


def test_previous_run_versions_are_reported_but_not_deleted(
    spark, store, tables, output_dir
):
    previous_dirs = sorted(map(str, Path(output_dir).glob("*/data/*")))
    receipt_df = run_driver_erasure(spark, tables.path, output_dir)
    assert values(receipt_df, *receipt_df.columns) == EXPECTED_RECEIPT
    assert (
        values(
            SnapshotTable(spark, f"{output_dir}/superseded_folders").read(), "folder"
        )
        == previous_dirs
    )
    assert all(Path(directory).exists() for directory in previous_dirs)
