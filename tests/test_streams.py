"""Multi-batch streaming tests: late data, restarts, batch replays and state eviction."""

import dataclasses
import datetime
import json
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException

from eventlake.functions.time import DAY, HOUR
from eventlake.operators.fleet.alarms import ROUTED_SCHEMA
from eventlake.operators.fleet.telemetry import well_formed
from eventlake.operators.fleet.weather import enrich_weather
from eventlake.plans.fleet.alarm_job import load_weather_history
from eventlake.sources.landing import read_body_files
from eventlake.sources.messages import Endpoint, read_messages, write_messages
from eventlake.sources.topics import TopicLog
from eventlake.streaming import (
    arrivals,
    cars,
    enrichment,
    fleet,
    fuel,
    image_catalog,
    images,
    scheduled,
    storage,
    weather,
)
from eventlake.streaming.redeliveries import drop_redeliveries
from eventlake.streaming.runtime import StreamRun
from tests.builders import (
    add_model,
    make_assignment,
    make_event,
    make_class_image,
    make_message,
    make_observation,
    record,
    make_request,
    make_stored_object,
    values,
)
from tests.compare import assert_same_rows, run_reference_sql


@pytest.fixture
def run(output_dir) -> StreamRun:
    """A catch-up run that reads one file per micro-batch, unless its job closes windows."""
    return StreamRun.new(output_dir, interval=None, max_input_files=1)


@pytest.fixture
def live(run) -> StreamRun:
    """The same run in live mode, reading one file per micro-batch."""
    return dataclasses.replace(run, interval="100 milliseconds")


def drain_and_read_output(job):
    """Process all available input, stop the live job and return its output."""
    for query in job.queries:
        query.processAllAvailable()
    job.stop()
    return job.read_output()


def count_state_rows(job) -> int:
    return sum(
        operator.numRowsTotal
        for query in job.queries
        for operator in query.lastProgress.stateOperators
    )


def delete_last_commit(run: StreamRun, stage: str = "main") -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(run.root, "checkpoints", run.run_id, stage, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdecimal()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def late_readings(tables) -> str:
    """Message 5 is late but within the watermark, message 8 is behind it, and message 9's window stays open."""
    batches = [
        [(1, 1, 10), (2, 2, 30), (3, 11, 50), (4, 12, 70)],
        [(5, 3, 50), (6, 100, 1)],
        [(7, 101, 3)],
        [(8, 4, 99)],
        [(9, 1000, 0)],
    ]
    for batch in batches:
        rows = [
            make_message(message_id, second, fuel=value, condition="rain")
            for message_id, second, value in batch
        ]
        tables.add("enriched_messages", rows)
    return tables.path


def test_live_outliers_accept_late_readings_report_dropped_rows_and_evict_state(
    spark, late_readings, live
):
    job = fuel.start_fuel_outliers(spark, late_readings, live)
    expected = [(4, 60), (5, 30), (7, 2)]
    assert values(drain_and_read_output(job), "message_id", "fuel_avg") == expected
    assert count_state_rows(job) == 1
    assert sum(batch.numInputRows for batch in job.queries[0].recentProgress) == 9
    assert values(live.late_rows(spark).read(), "batch_no", "dropped") == [(3, 1)]
    assert abs(int(Path(live.folder).name) - time.time()) < HOUR and list(
        Path(live.folder).glob("*.json")
    )

    delete_last_commit(live)
    assert (
        values(
            drain_and_read_output(fuel.start_fuel_outliers(spark, late_readings, live)),
            "message_id",
            "fuel_avg",
        )
        == expected
    )


@pytest.mark.parametrize("cap", [None, 1])
def test_backlog_windows_do_not_depend_on_max_input_files(
    spark, late_readings, output_dir, cap
):
    run = StreamRun.new(output_dir, interval=None, max_input_files=cap)
    stats = fuel.start_fuel_stats(spark, late_readings, run).finish()
    assert values(stats, "window_start", "readings") == [(0, 4), (10, 2), (100, 2)]
    assert run.late_rows(spark).read().isEmpty()


def test_unbounded_join_includes_late_reading_dropped_by_aggregation(
    spark, late_readings, live
):
    pairs = drain_and_read_output(
        fuel.start_fuel_above_means(spark, late_readings, live, window_seconds=10)
    )
    assert pairs.count() == 13
    assert values(pairs.where("message_id = 8"), "fuel_avg") == [2, 30, 60]


def test_live_run_respects_rate_limit_and_max_files_per_batch(
    spark, late_readings, output_dir
):
    run = StreamRun.new(output_dir, interval="100 milliseconds")
    source = read_messages(
        spark,
        Endpoint.files(f"{late_readings}/enriched_messages.parquet"),
        max_per_batch=3,
    )
    job = fuel.write_fuel_outliers(source, run, max_files=1)
    (query,) = job.queries
    query.processAllAvailable()
    job.stop()
    assert [batch.numInputRows > 0 for batch in query.recentProgress].count(True) == 2
    assert len(list(Path(run.folder).glob("*.json"))) <= query.lastProgress.batchId + 1
    assert {4, 7} <= set(values(job.read_output(), "message_id"))


def test_broker_overrides_only_telemetry_table(
    spark, late_readings, tables, output_dir
):
    broker = Endpoint.files(f"{late_readings}/enriched_messages.parquet").capped(3)
    run = StreamRun.new(output_dir, interval=None, broker=broker)
    job = fleet.start_sensor_routing(
        spark, tables.add("weather_observations", [make_observation(1, 0)]).path, run
    )
    assert values(job.finish(), "route") == ["enriched"] * 9
    assert [batch.numInputRows for batch in job.queries[0].recentProgress] == [7, 2]


def test_live_jobs_read_weather_and_objects_added_after_startup(
    spark, tables, output_dir
):
    add_model(tables).add("fleet_messages", [make_message(1)]).add(
        "cloud_events", [make_event("early", "otter")]
    )
    routing_job = fleet.start_sensor_routing(
        spark, tables.path, StreamRun(output_dir, "a", "100 milliseconds")
    )
    caption_job = images.start_caption_outbox(
        spark, tables.path, StreamRun(output_dir, "b", "100 milliseconds")
    )
    for job in (routing_job, caption_job):
        job.queries[0].processAllAvailable()
    tables.add("weather_observations", [make_observation(1, 0)]).add(
        "stored_objects", [make_stored_object("otter", make_class_image(1))]
    )
    tables.add("fleet_messages", [make_message(2)]).add(
        "cloud_events", [make_event("late", "otter")]
    )
    for job in (routing_job, caption_job):
        job.queries[0].processAllAvailable()
        job.stop()
    assert values(routing_job.read_output(), "message_id", "route") == [
        (1, "reject"),
        (2, "enriched"),
    ]
    assert values(caption_job.read_output(), "event_id") == ["late"]


def test_stream_enrichment_supports_weather_too_large_to_broadcast(
    spark, odd_dir, as_if_huge, run
):
    enriched = enrich_weather(
        well_formed(run.read(spark, odd_dir, "fleet_messages")),
        load_weather_history(spark, odd_dir),
    )
    expected = run_reference_sql(odd_dir, "weather_enrichment")
    assert_same_rows(
        run.write_parquet(enriched.select(*expected.column_names)).finish().distinct(),
        expected,
    )


def test_forward_topic_sends_each_alarm_once(spark, tables, run, tmp_path):
    target = Endpoint.files(str(tmp_path / "forwarded"))
    for car_id in ("7", "8"):
        tables.add(
            "fleet_messages", [make_message(int(car_id), car=car_id, pressure=1)]
        )
        fleet.start_sensor_routing(spark, tables.path, run).finish()
        fleet.forward_topic(TopicLog(spark, run.folder), "alarms", target, run).finish()
    bodies = values(spark.read.parquet(target.options["path"]), "body")
    assert [json.loads(body)["ID"] for body in bodies] == ["7", "8"]


def test_stream_fails_to_start_on_missing_table(spark, tmp_path, run):
    with pytest.raises(FileNotFoundError, match="enriched_messages"):
        fuel.start_fuel_stats(spark, str(tmp_path), run)


def test_duplicates_within_batch_are_dropped_before_state_store(spark, tables, run):
    tables.add(
        "fleet_messages", [make_message(2**60)] * 5000 + [make_message(2**60 + 1)]
    ).add("fleet_messages", [make_message(2**60)])
    job = run.write_parquet(
        drop_redeliveries(
            run.read(spark, tables.path, "fleet_messages"), ["message_id"]
        )
    )
    assert values(job.finish(), "message_id") == [2**60, 2**60 + 1]
    state_operators = [
        batch.stateOperators[0] for batch in job.queries[0].recentProgress
    ]
    assert [
        operator.customMetrics["numDroppedDuplicateRows"]
        for operator in state_operators
    ] == [0, 1]


def test_window_spanning_many_message_id_buckets_has_one_mean(spark, tables, live):
    message_ids = [-(2**40), -1, 0, 4095, 4096, *range(10_000, 1_000_000, 5_000)]
    rows = [
        make_message(message_id, index % 10, fuel=index, condition="rain")
        for index, message_id in enumerate(message_ids)
    ]
    tables.add("enriched_messages", rows[::2]).add(
        "enriched_messages", [*rows[1::2], make_message(5, HOUR)]
    )
    outliers = drain_and_read_output(fuel.start_fuel_outliers(spark, tables.path, live))
    assert values(outliers, "message_id", "fuel_avg") == [
        (message_id, 101) for message_id in message_ids[102:]
    ]


def test_scheduled_stream_resumes_and_reports_dropped_late_readings(
    spark, tables, output_dir
):
    run = StreamRun(output_dir, "first", interval=None)

    def run_catch_up(run: StreamRun, day: int) -> list:
        messages = run.read(spark, tables.path, "enriched_messages")
        stats = scheduled.resume_fuel_stats(messages, run, datetime.date(2025, 3, day))
        windows = values(stats, "window_start", "readings", "run_date")
        return [(start, count, date.day) for start, count, date in windows]

    tables.add(
        "enriched_messages",
        [make_message(1, 30), make_message(2, 40), make_message(3, 100)],
    )
    assert run_catch_up(run, 1) == run_catch_up(run, 2) == [(30, 1, 1)]
    tables.add(
        "enriched_messages",
        [
            make_message(4, 38),
            make_message(5, 39),
            make_message(6, 41),
            make_message(7, 150),
        ],
    )
    assert run_catch_up(run, 3) == [(30, 1, 1), (40, 2, 3)]
    reports = values(
        scheduled.get_run_report_table(spark, run).read(),
        "run_date",
        "readings",
        "dropped_as_late",
    )
    assert [report[1:] for report in reports] == [(3, 0), (0, 0), (4, 2)]

    assert run_catch_up(StreamRun(output_dir, "second", interval=None), 4) == [
        (30, 3, 4),
        (40, 2, 4),
    ]
    assert run_catch_up(run, 5) == [(30, 1, 1), (40, 2, 3)]


@pytest.mark.parametrize(
    ("start", "name"),
    [
        (fleet.start_sensor_routing, "sensor_routing_stream"),
        (storage.start_storage_actions, "storage_action_stream"),
        (storage.start_bucket_traffic, "bucket_traffic_stream"),
        (images.start_caption_outbox, "caption_outbox_stream"),
        (arrivals.start_fuel_batch_alarms, "fuel_batch_alarms_stream"),
        (enrichment.start_live_enrichment, "live_enrichment_stream"),
        (image_catalog.start_image_catalog, "image_catalog_stream"),
    ],
)
def test_output_is_unaffected_by_batch_boundaries_and_replay(
    spark, odd_dir, run, start, name
):
    start(spark, odd_dir, run).finish()
    delete_last_commit(run)
    replay_job = start(spark, odd_dir, run)
    assert_same_rows(replay_job.finish(), run_reference_sql(odd_dir, name))
    assert replay_job.queries[0].recentProgress[0].batchId == 1


def test_replayed_arrival_batch_does_not_publish_duplicate_alarms(spark, tables, run):
    rows = [
        make_message(1, 0, fuel=10, condition="rain", landed=500),
        make_message(2, 499, fuel=30, condition="rain", landed=509),
    ]
    tables.add(
        "enriched_messages",
        [*rows, make_message(3, 0, fuel=5, condition="rain", landed=510)],
    )
    arrivals.start_fuel_batch_alarms(spark, tables.path, run).finish()
    delete_last_commit(run)
    replayed = arrivals.start_fuel_batch_alarms(spark, tables.path, run).finish()
    assert values(replayed, "message_id", "batch_start") == [(1, 500)]
    (body,) = values(TopicLog(spark, run.folder).read("alarms", "body binary"), "body")
    assert json.loads(body) == {"ID": "7", "Type": "LowFuelEfficiency"}


def build_message_batch(
    message_id: int, fuel_efficiency: float, arrival_second: int
) -> list[dict]:
    return [
        make_message(
            message_id, fuel=fuel_efficiency, condition="rain", landed=arrival_second
        )
    ]


def test_arrival_batch_is_evaluated_in_full_across_files_and_restarts(
    spark, tables, run, live
):
    tables.add("enriched_messages", build_message_batch(1, 10, 500)).add(
        "enriched_messages", build_message_batch(2, 30, 505)
    )
    assert drain_and_read_output(
        arrivals.start_fuel_batch_alarms(spark, tables.path, live)
    ).isEmpty()
    tables.add(
        "enriched_messages",
        build_message_batch(3, 80, 509) + build_message_batch(4, 1, 510),
    ).add("enriched_messages", build_message_batch(5, 3, 519))
    alarms_df = drain_and_read_output(
        arrivals.start_fuel_batch_alarms(spark, tables.path, live)
    )
    assert values(alarms_df, "message_id", "fuel_avg") == [(1, 40), (2, 40)]
    alarms_df = arrivals.start_fuel_batch_alarms(spark, tables.path, run).finish()
    assert values(alarms_df, "message_id", "fuel_avg") == [(1, 40), (2, 40), (4, 2)]
    assert not TopicLog(spark, run.folder).has_topic(arrivals.CORRECTIONS_TOPIC)


def test_late_rows_correct_alarms_of_evaluated_arrival_batch(spark, tables, output_dir):
    def run_catch_up(rows: list[dict]) -> list:
        job = arrivals.start_fuel_batch_alarms(
            spark, tables.add("enriched_messages", rows).path, run
        )
        return values(job.finish(), "message_id", "fuel_avg")

    run = StreamRun.new(output_dir, interval=None)
    assert run_catch_up(
        build_message_batch(1, 20, 500) + build_message_batch(2, 30, 501)
    ) == [(1, 25)]
    assert run_catch_up(build_message_batch(3, 1, 502)) == [(3, 17)]
    assert run_catch_up(build_message_batch(4, 49, 503)) == [(1, 25), (3, 25)]
    assert values(
        TopicLog(spark, run.folder).read("alarms", "message_id bigint"), "message_id"
    ) == [1, 3]


def test_message_first_delivered_days_late_still_raises_alarm(spark, tables, run):
    tables.add("fleet_messages", [make_message(1, 3 * DAY, body="{")]).add(
        "fleet_messages", [make_message(2, 3 * DAY)]
    )
    tables.add("fleet_messages", [make_message(3, pressure=1)]).add(
        "fleet_messages", [make_message(3, pressure=1)]
    )
    assert values(
        fleet.start_fleet_alarms(spark, tables.path, run).finish(), "message_id"
    ) == [3]


def test_live_enrichment_calls_service_once_per_reading_and_reads_new_assignments(
    spark, tables, live
):
    call_count = spark.sparkContext.accumulator(0)

    def fake_weather_service(request: str) -> tuple[int, str]:
        call_count.add(1)
        return (
            200,
            {"7": '{"temperature":-3,"weatherCondition":"snow"}', "8": "no json"}[
                json.loads(request)["id"]
            ],
        )

    tables.add(
        "fleet_messages",
        [
            make_message(1),
            make_message(2, car="8"),
            make_message(3, car="9", pressure=1),
            make_message(4, body="{"),
        ],
    )
    job = enrichment.start_live_enrichment(
        spark, tables.path, live, lambda: fake_weather_service
    )
    job.queries[0].processAllAvailable()
    tables.add("driver_assignments", [make_assignment(1, 0, 100)]).add(
        "fleet_messages", [make_message(5, condition="rain")]
    )
    assert values(
        drain_and_read_output(job),
        "message_id",
        "route",
        "status",
        "driver_id",
        "weather_condition",
    ) == [
        (1, "enriched", 200, None, "snow"),
        (2, "call_failed", 502, None, None),
        (3, "alarm", None, None, None),
        (3, "call_failed", 500, None, None),
        (4, "bad_body", None, None, None),
        (5, "enriched", 200, 100, "snow"),
    ]
    assert call_count.value == 4
    log = TopicLog(spark, live.folder)
    assert values(log.read("alarms", "body binary"), "body") == [
        b'{"ID":"9","Type":"LowTirePressue"}'
    ]
    assert values(log.read("enriched", "body binary"), "body")[0].endswith(
        b'"weatherCondition":"snow","driverId":100}'
    )


@pytest.mark.parametrize("session", ["spark", "unusual_spark"])
def test_live_enrichment_stores_batch_only_as_compressed_output(
    request, session, tables, run, monkeypatch
):
    spark = request.getfixturevalue(session)
    checkpoint_row_counts = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        checkpoint_row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_count)
    tables.add("fleet_messages", [make_message(i, i) for i in range(4000)])
    tables.add(
        "driver_assignments",
        [make_assignment(1, 0, 100), make_assignment(2, 3000, 200)],
    )
    routes = enrichment.start_live_enrichment(
        spark, tables.path, run, lambda: lambda reading: (200, "{}")
    ).finish()
    assert values(routes.groupBy("driver_id").count(), "driver_id", "count") == [
        (100, 3000),
        (200, 1000),
    ]
    assert max(checkpoint_row_counts) < 1000
    files = Path(run.folder, "enriched").rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_catalog_ingests_body_files_and_late_create_does_not_restore_deleted_object(
    spark, tables, run, tmp_path
):
    def ingest_bodies(**requests_by_filename: dict) -> list:
        for filename, row in requests_by_filename.items():
            (tmp_path / "bodies" / filename).write_text(row["body"])
        job = image_catalog.start_image_catalog(
            spark, tables.path, run, body_dir=f"{tmp_path}/bodies", base_url=""
        )
        return values(job.finish(), "object_key", "outcome", "label")

    (tmp_path / "bodies").mkdir()
    add_model(tables).add(
        "stored_objects", [make_stored_object("photos/a", make_class_image(2))]
    )
    uploads = make_request(1, record("a"), record("b"), record("c", "?"))
    delete_record = record("b", "9", name="ObjectRemoved:Delete")
    assert ingest_bodies(first=uploads, bad=make_request(2, body="ping")) == [
        ("a", "ok", "hourglass"),
        ("b", "fetch_failed", None),
    ]
    assert (
        ingest_bodies(second=make_request(3, delete_record))
        == ingest_bodies(third=make_request(4, record("b", "5")))
        == [("a", "ok", "hourglass")]
    )
    rejected_df = TopicLog(spark, run.folder).read(
        image_catalog.SET_ASIDE, image_catalog.SET_ASIDE_SCHEMA
    )
    assert values(rejected_df, "reason", "record_index") == [
        ("bad_envelope", None),
        ("incomplete_record", 2),
    ]


def test_both_fleet_stages_resume_without_losing_or_duplicating_alarms(
    spark, tables, run
):
    def resume() -> list:
        return values(
            fleet.start_fleet_alarms(spark, tables.path, run).finish(),
            "message_id",
            "measured",
            "fuel_avg",
        )

    low_pressure_message = make_message(1, pressure=1, fuel=10)
    tables.add("weather_observations", [make_observation(1, 0)]).add(
        "fleet_messages", [low_pressure_message, make_message(2, body="{")]
    )
    assert resume() == [(1, 1, None)]
    delete_last_commit(run, "routing")
    delete_last_commit(run, "fuel")
    tables.add(
        "fleet_messages",
        [low_pressure_message, make_message(3, 5, fuel=30), make_message(4, 70)],
    )
    assert resume() == [(1, 1, None), (1, 10, 20)]
    assert values(
        TopicLog(spark, run.folder).read("rejects", ROUTED_SCHEMA), "reason"
    ) == ["bad_body"]


def test_alarm_suppression_cooldown_survives_restart(spark, tables, run):
    def resume(*seconds: int) -> list:
        tables.add(
            "fleet_messages",
            [make_message(second, second, pressure=1) for second in seconds],
        )
        return values(
            cars.start_alarm_suppression(spark, tables.path, run).finish(),
            "message_id",
            "held_before",
        )

    assert resume(10, 20) == []
    assert resume(0, 20, 100) == [(0, 0)]
    assert resume(299, 300, 599, 700) == [(0, 0), (300, 4)]


def test_inactive_car_is_reported_once_and_evicted_from_state(spark, tables, run):
    tables.add(
        "fleet_messages",
        [
            make_message(1, 0),
            make_message(2, 300, pressure=1),
            make_message(3, 659, car="other"),
        ],
    )
    assert cars.start_silent_cars(spark, tables.path, run).finish().isEmpty()
    job = cars.start_silent_cars(
        spark,
        tables.add("fleet_messages", [make_message(4, 900, car="other")]).path,
        run,
    )
    assert values(
        job.finish(), "car_id", "active_since", "last_seen_at", "left_low"
    ) == [("7", 0, 300, True)]
    assert count_state_rows(job) == 2


def test_pressure_loss_is_detected_when_peak_arrives_out_of_order(spark, tables, live):
    tables.add(
        "fleet_messages",
        [make_message(1, 40, pressure=2.25), make_message(2, 41, pressure=2.25)],
    )
    tables.add(
        "fleet_messages",
        [make_message(3, 10, pressure=3), make_message(1, 40, pressure=2.25)],
    )
    job = cars.start_pressure_losses(
        spark, tables.add("fleet_messages", [make_message(4, HOUR)]).path, live
    )
    assert values(
        drain_and_read_output(job), "message_id", "recent_peak", "already_low"
    ) == [(1, 3, False)]
    assert count_state_rows(job) == 2


def test_closed_sliding_windows_are_evicted_from_state(spark, tables, live):
    low_pressure_message = make_message(1, pressure=1)
    tables.add("fleet_messages", [low_pressure_message]).add(
        "fleet_messages", [low_pressure_message, make_message(2, HOUR)]
    )
    job = cars.start_cell_alarm_rates(spark, tables.path, live)
    assert values(drain_and_read_output(job), "window_start", "alarms") == [
        (start, 1) for start in range(-240, 1, 60)
    ]
    # Only the last reading's open one-minute window remains in state.
    assert count_state_rows(job) == 1


FEEDS = {
    "fleet_messages": [make_message(1, 100), make_message(2, DAY)],
    "weather_observations": [
        make_observation(1, 0),
        make_observation(2, 100),
        make_observation(3, 101),
        make_observation(4, DAY),
    ],
}


@pytest.mark.parametrize("first", FEEDS)
def test_weather_join_does_not_depend_on_stream_arrival_order(
    spark, tables, output_dir, first
):
    job = weather.start_weather_join(
        spark, tables.path, StreamRun.new(output_dir, interval="100 milliseconds")
    )
    for table in sorted(FEEDS, key=lambda name: name != first):
        tables.add(table, FEEDS[table])
        job.queries[0].processAllAvailable()
    job.stop()
    assert values(job.read_output(), "message_id", "observation_id") == [(1, 2)]


def test_live_weather_join_emits_after_one_minute_and_evicts_old_observations(
    spark, tables, live
):
    def ingest_rows(table: str, *rows: dict) -> list:
        tables.add(table, list(rows))
        job.queries[0].processAllAvailable()
        return values(job.read_output(), "message_id", "observation_id")

    job = weather.start_weather_join(
        spark, tables.add("weather_observations", [make_observation(1, 0)]).path, live
    )
    assert ingest_rows(
        "fleet_messages", make_message(1, 100), make_message(2, 160)
    ) == [(1, 1)]
    ingest_rows(
        "weather_observations", make_observation(2, 150), make_observation(3, 3 * DAY)
    )
    assert ingest_rows(
        "fleet_messages", make_message(1, 100), make_message(3, 3 * DAY)
    ) == [(1, 1), (2, 2)]
    assert ingest_rows("fleet_messages", make_message(4, 100)) == [(1, 1), (2, 2)]
    job.stop()
    assert values(
        TopicLog(spark, live.folder).read(weather.OVERDUE, "message_id bigint"),
        "message_id",
    ) == [4]


def test_weather_join_buffers_readings_across_restarts_and_catch_up_resolves_all(
    spark, tables, run
):
    for table, rows in FEEDS.items():
        weather.start_weather_join(spark, tables.add(table, rows).path, run).finish()
    tables.add("fleet_messages", [make_message(3, 2 * DAY)]).add(
        "weather_observations", [make_observation(5, 2 * DAY)]
    )
    matches = weather.start_weather_join(spark, tables.path, run).finish()
    assert values(matches, "message_id", "observation_id") == [(1, 2), (2, 4), (3, 5)]


def test_weather_match_is_stored_once_without_reading_payload(spark, tables, run):
    invalid_messages = [
        make_message(3, body=None),
        make_message(4, body=""),
        make_message(5, position=(None, "20.5")),
    ]
    tables.add(
        "fleet_messages",
        [
            make_message(1, 100),
            make_message(1, 100),
            make_message(2, 100, car=None),
            *invalid_messages,
        ],
    )
    tables.add(
        "weather_observations",
        [make_observation(1, 0)] * 2
        + [make_observation(2, None), make_observation(3, 50, None)],
    )
    matches = weather.start_weather_join(spark, tables.path, run).finish()
    assert values(matches, *matches.columns) == [
        (1, "7", 1, 0, 5, "rain"),
        (2, "", 1, 0, 5, "rain"),
    ]
    assert pq.read_table(Path(run.folder, weather.MATCHES))["reading"].null_count == 2


def test_uploads_too_old_to_match_are_evicted_from_state(spark, tables, live):
    url = "https://objects.example/photos/a.pgm"
    tables.add("storage_notifications", [make_request(1, record(second=100))])
    tables.add("cloud_events", [make_event("early", url, 39.999)])
    tables.add(
        "storage_notifications",
        [make_request(2, record(second=100)), make_request(3, record(second=3 * DAY))],
    )
    tables.add(
        "cloud_events",
        [
            make_event("a", url, 40),
            make_event("b", url, 160),
            make_event("later", "other", 3 * DAY),
        ],
    )
    job = storage.start_upload_matches(spark, tables.path, live)
    assert values(drain_and_read_output(job), "event_id", "lag_ms") == [
        ("a", -60_000),
        ("b", 60_000),
    ]
    # Only the last upload and event remain: one deduplication row each, plus one join row per salt or time bucket.
    assert count_state_rows(job) == (1 + storage.NUM_SALTS) + (1 + 2)


def test_upload_catch_up_skips_state_row_tracking_and_live_run_resumes_from_checkpoint(
    spark, tables, run, live
):
    url = "https://objects.example/photos/a.pgm"
    later_second = 3 * DAY
    uploads = [
        make_request(1, record(second=100)),
        make_request(2, record(second=later_second)),
        make_request(3, body=None),
        make_request(4),
    ]
    events = [
        make_event("a", url, 101),
        make_event("b", url, later_second),
        make_event(None, url, 101),
        make_event("untimed", url, None),
    ]
    tables.add("storage_notifications", uploads * 2).add("cloud_events", events * 2)
    job = storage.start_upload_matches(spark, tables.path, run)
    assert values(job.finish(), "event_id", "lag_ms") == [("a", 1000), ("b", 0)]
    assert count_state_rows(job) == 0

    tables.add(
        "cloud_events",
        [make_event("b", url, later_second), make_event("c", url, later_second + 2)],
    )
    job = storage.start_upload_matches(spark, tables.path, live)
    assert values(drain_and_read_output(job), "event_id", "lag_ms") == [
        ("a", 1000),
        ("b", 0),
        ("c", 2000),
    ]
    assert count_state_rows(job) == (1 + storage.NUM_SALTS) + 2 * (1 + 2)


def test_upload_join_state_stores_do_not_preallocate_disk_space(spark, tables, run):
    def list_manifests() -> set[Path]:
        return set(
            Path(SparkFiles.getRootDirectory()).parent.glob("*/workingDir*/MANIFEST-*")
        )

    tables.add("storage_notifications", [make_request(1, record())]).add(
        "cloud_events", [make_event("a", "other")]
    )
    existing_manifests = list_manifests()
    original_conf = spark.conf.getAll
    storage.start_upload_matches(spark, tables.path, run).finish()
    assert (
        max(
            file.stat().st_blocks * 512
            for file in list_manifests() - existing_manifests
        )
        < 1 << 20
    )
    assert spark.conf.getAll == original_conf


def test_failed_action_stops_stream_and_restart_replays_batch(spark, tables, run):
    tables.add(
        "storage_notifications",
        [
            make_request(1, record()),
            make_request(2, Type="SubscriptionConfirmation"),
            make_request(3),
        ],
    )
    log = TopicLog(spark, run.folder)

    def log_and_fail(changes, name):
        storage.make_log_action(log)(changes, name)
        raise OSError("power cut")

    requests = run.read(spark, tables.path, "storage_notifications")
    with pytest.raises(StreamingQueryException, match="power cut"):
        storage.apply_object_action(requests, log_and_fail, run).awaitTermination()
    assert values(
        storage.start_storage_actions(spark, tables.path, run).finish(), "request_id"
    ) == [1]
    other_request_ids = [
        values(log.read(topic, "request_id bigint"), "request_id")
        for topic in ("subscriptions", "rejects")
    ]
    assert other_request_ids == [[2], [3]]


def test_caption_outbox_deduplicates_events_across_restarts(spark, tables, run):
    add_model(tables).add(
        "stored_objects", [make_stored_object("otter", make_class_image(1))]
    )
    for events in (
        [make_event("a", "otter"), make_event("b", "missing")],
        [make_event("a", "otter"), make_event("c", "otter", None)],
    ):
        outbox = images.start_caption_outbox(
            spark, tables.add("cloud_events", events).path, run
        ).finish()
    assert values(outbox, "event_id") == ["a", "c"]
    failures = TopicLog(spark, run.folder).read("failures", images.FAILURE_SCHEMA)
    assert values(failures, "event_id", "outcome", "status") == [
        ("b", "fetch_failed", 503)
    ]


def test_body_files_are_forwarded_as_messages_without_changing_session_conf(
    spark, tmp_path, run
):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "one").write_text("{\n}")
    original_conf = spark.conf.getAll
    bodies = read_body_files(spark, str(tmp_path / "landing"), streaming=True)
    run.start(
        spark, write_messages(bodies, Endpoint.files(run.folder))
    ).awaitTermination()
    assert values(spark.read.parquet(run.folder), "body") == ["{\n}"]
    assert spark.conf.getAll == original_conf
