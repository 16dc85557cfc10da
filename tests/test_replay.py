"""Tests for quarantine replay and JSON field profiling. The malformed bodies are synthetic."""

import json

import pytest

from eventlake.plans.census import payload_field_census
from eventlake.plans.fleet.replay import run_quarantine_replay
from eventlake.sources.snapshots import SnapshotTable
from eventlake.sources.topics import TopicLog
from tests.builders import ABSENT, make_message, make_observation, make_request, values


def test_replay_coerces_types_matches_nearby_weather_and_publishes_no_duplicates(
    spark, tables, output_dir, monkeypatch
):
    def read_published(topic: str) -> list:
        return values(
            TopicLog(spark, output_dir).read(topic, "message_id bigint, body binary"),
            "message_id",
            "body",
        )

    def fail_replace(table, df):
        raise OSError("power cut")

    rejects = [
        make_message(
            1, car=7, pressure="01.5", position=(1e-7, 179.9), temperature="warm"
        ),
        make_message(2, pressure="1.5", position=("50", "50")),
        make_message(3, pressure=1, position=("89.9", "0")),
        make_message(4, car=7.0),
        make_message(5, position=(91, 0)),
    ]
    tables.add("fleet_messages", rejects * 2)
    tables.add(
        "weather_observations",
        [
            make_observation(1, 0, position=(0, -179.9)),
            make_observation(2, 0, position=(89.9, 170)),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(SnapshotTable, "replace", fail_replace)
        run_quarantine_replay(spark, tables.path, output_dir)

    tables.add(
        "weather_observations",
        [
            make_observation(3, 0, position=(49.5, 50)),
            make_observation(4, 0, position=(49.2, 50)),
        ],
    )
    outcomes = values(
        run_quarantine_replay(spark, tables.path, output_dir),
        "message_id",
        "outcome",
        "observation_id",
    )
    assert outcomes == [
        (2, "recovered", 3),
        (4, "bad_body", None),
        (5, "no_position", None),
    ]
    assert [message_id for message_id, _ in read_published("alarms")] == [1, 2]
    enriched = [
        (message_id, json.loads(body)["latitude"])
        for message_id, body in read_published("enriched")
    ]
    assert enriched == [(1, "0.0000001"), (2, "50"), (3, "89.9")]
    quarantine_df = SnapshotTable(spark, f"{output_dir}/quarantine").read()
    assert values(quarantine_df, "message_id", "body") == [
        (4, rejects[3]["body"]),
        (5, rejects[4]["body"]),
    ]


def test_field_census_counts_each_path_and_type_once_per_payload(spark, tables):
    bodies = [
        '{"a":1,"a":[[true,false],{"\\u0062":null}]} ',
        '{"a":"{}"}',
        "{} x",
        '{"a":NaN}',
        "[]",
        b"\xff",
        None,
        "{}",
    ]
    tables.add(
        "fleet_messages",
        [make_message(i, body=body, landed=i) for i, body in enumerate(bodies)],
    )
    envelopes = [
        make_request(1, Message=""),
        make_request(2),
        make_request(3, Message=ABSENT),
        make_request(4, Type="SubscriptionConfirmation"),
    ]
    profile_df = payload_field_census(
        spark, tables.add("storage_notifications", envelopes).path
    )
    columns = [
        "field_path",
        "json_type",
        "payloads",
        "payload_share",
        "first_seen_at",
        "last_seen_at",
    ]
    assert values(profile_df.where("feed = 'fleet_messages'"), *columns) == [
        ("$", "invalid", 5, 5 / 8, 2, 6),
        ("$", "object", 3, 3 / 8, 0, 7),
        ("$.a", "array", 1, 1 / 8, 0, 0),
        ("$.a", "string", 1, 1 / 8, 1, 1),
        ("$.a[]", "array", 1, 1 / 8, 0, 0),
        ("$.a[]", "object", 1, 1 / 8, 0, 0),
        ("$.a[].b", "null", 1, 1 / 8, 0, 0),
        ("$.a[][]", "boolean", 1, 1 / 8, 0, 0),
    ]
    assert values(profile_df.where("feed = 'storage_message'"), *columns[:4]) == [
        ("$", "invalid", 1, 0.5),
        ("$", "object", 1, 0.5),
        ("$.Records", "array", 1, 0.5),
    ]
