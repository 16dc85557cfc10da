"""Generators for small, low-cardinality raw tables with many ties, boundary values and hot keys.

All data is synthetic, including the deliberately corrupted bodies.
"""

import json
import math
import random

import numpy as np

from eventlake.functions.time import DAY, HOUR
from tests import builders as build
from tests.builders import ABSENT, Tables

MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "17",
    "[{}]",
    "{'id':'7'}",
    '{"id":"7",',
    '{"id":"7",}',
    '{"x":NaN}',
]
BASE_URL = "https://objects.example/photos/"


def _generate_messages(rng: random.Random, enriched: bool) -> list[dict]:
    car_ids = (
        ["0"] * 8
        + ["7"] * 3
        + ["007", " 7", "8", 'van "ä"', "99999999999", "", None, ABSENT]
    )
    positions = [
        ("-0.5", "-0.001"),
        ("90", "180"),
        ("", ""),
        ("91", "0"),
        ("1e1", "20"),
        ("55.1", ABSENT),
        ("3", "3"),
    ]
    rows, second = [], 0
    for message_id in range(700):
        second += rng.choice(
            [0] * 12 + [1] * 12 + [3, 9, 10, 29, 30, 31, 299, 300, 301, 2 * HOUR]
        )
        nearby_position = (
            f"{10.5 + rng.randrange(9) / 200:.3f}",
            f"{20.5 + rng.randrange(3) / 20:.2f}",
        )
        fields = {
            "car": rng.choice(car_ids),
            "pressure": rng.choice(
                [1.0, 1.5, 2, 2.5, 2.5, 3.25] * 3
                + [1.99999998, 0, 5, -1, None, ABSENT, "2", 1e39]
            ),
            "fuel": rng.choice(
                [10, 30.25, 30.25, 50.5, 0.1] * 4
                + [100, 950, None, ABSENT, "n/a", True]
            ),
            "position": (
                rng.choice(positions) if rng.random() < 0.25 else nearby_position
            ),
            "landed": second + rng.choice([1] * 12 + [0, 60, 61, HOUR, DAY]),
        }
        if 300 <= message_id < 400:
            fields |= {
                "car": "0",
                "pressure": 1.5,
                "fuel": rng.choice([0, None, ABSENT]),
            }
        elif rng.random() < 0.05:
            fields["body"] = rng.choice([*MALFORMED_JSON, b'{"id":"\xff"}'])
        if enriched or rng.random() < 0.05:
            fields["condition"] = rng.choice(
                ["rain"] * 8 + ["snow"] * 3 + ["Rain", "rain ", "", None]
            )
            fields["temperature"] = rng.choice([-3, 0, 8, 21, None])
        rows.append(build.make_message(message_id * 37 % 701, second, **fields))
    # Add two dense windows: one with identical values and one with a single outlier.
    for i, fuel in enumerate([0.1] * 19 + [99]):
        rows.append(
            build.make_message(
                1000 + i, HOUR + i, fuel=fuel, condition="fog", temperature=1
            )
        )
    return rows


def _generate_observations(rng: random.Random) -> list[dict]:
    positions = [(10.2, 20.7)] * 8 + [
        (-0.1, -0.9),
        (90.0, 180.0),
        (None, 20.7),
        (math.nan, 20.7),
        (10.2, 380.7),
    ]
    return [
        build.make_observation(
            i,
            rng.randrange(60) * HOUR + rng.choice([0, 0, 0.5, 600]) if i % 30 else None,
            rng.choice(["rain", "rain", "snow", "Rain", "", None]),
            rng.choice(positions),
            rng.choice([-6, -5, -1, 0, 4, 5, None]),
        )
        for i in range(120)
    ]


def _generate_assignments(rng: random.Random) -> list[dict]:
    return [
        build.make_assignment(
            i,
            rng.randrange(-5, 70) * HOUR,
            rng.choice([1, 1, 2, None]),
            rng.choice(["0"] * 5 + ["7", "007", "8 "]),
            rng.randrange(3) * DAY,
        )
        for i in range(300)
    ]


def _generate_record(rng: random.Random) -> dict | None:
    keys = ["hot.pgm"] * 12 + [
        "1.pgm",
        "2.pgm",
        "a//b",
        "a/",
        "/c",
        "a/b/é%2Fc",
        "",
        None,
    ]
    sequencer = (
        rng.choice(["", "00"]) + f"{rng.randrange(150) * 16 ** rng.choice([0, 17]):X}"
    )
    record = build.record(
        rng.choice(keys),
        rng.choice([sequencer] * 20 + ["1f", "", None]),
        rng.choice([10] * 20 + [0, 2**40, None] * 2 + ["10", 1.5]),
        rng.randrange(12) * 30 + rng.choice([0, 0, 0.001, HOUR, DAY]),
        rng.choice(
            ["ObjectCreated:Put"] * 8
            + ["ObjectRemoved:Delete"] * 2
            + ["ObjectTagging:Put"]
        ),
        rng.choice(["photos"] * 8 + ["Photos", "backup", ""]),
        rng.choice(["e1", "e1", "e1", "e2", "", None]),
    )
    invalid_fields = [
        {"eventTime": "2025-02-30T00:00:00.000Z"},
        {"eventTime": "2025"},
        {"s3": "x"},
        {"awsRegion": 3},
    ]
    return (
        record | rng.choice([{}] * 40 + invalid_fields) if rng.random() < 0.98 else None
    )


def _generate_requests(rng: random.Random) -> list[dict]:
    subscription = {
        "Type": "SubscriptionConfirmation",
        "SubscribeURL": "https://confirm.example/1",
    }
    envelopes = [
        *({"body": body} for body in MALFORMED_JSON),
        *(
            {"Message": text}
            for text in [
                *MALFORMED_JSON,
                "{}",
                '{"Records":"x"}',
                '{"records":[{}]}',
                {},
                ABSENT,
            ]
        ),
        *(subscription | {"Message": text} for text in ["first", "second", None]),
        {"Type": "subscriptionconfirmation"},
        {"Type": ABSENT, "TopicArn": None, "MessageId": "", "Timestamp": "soon"},
        {"Subject": 5},
    ]
    return [
        build.make_request(
            i,
            *(_generate_record(rng) for _ in range(rng.choice([1] * 8 + [0, 2, 4]))),
            second=rng.randrange(3) * DAY + rng.randrange(2),
            **(envelopes[i] if i < len(envelopes) else {}),
        )
        for i in range(350)
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(200):
        key = rng.choice(["hot.pgm", f"{rng.randrange(70)}.pgm"])
        second = (
            rng.randrange(12) * 30 + rng.choice([0, 0, 0.0005, DAY]) if i % 20 else None
        )
        row = build.make_event(
            f"event-{i}", rng.choice(["{}", " {}\n\t"]).format(BASE_URL + key), second
        )
        data = {
            "bucket": {"name": "photos"},
            "object": {"key": rng.choice([key] * 9 + [5, None])},
        }
        envelope = {
            "eventType": rng.choice(
                ["aws.s3.object.created"] * 9 + ["", "AWS.S3.OBJECT.CREATED", 1]
            ),
            "data": rng.choice([data] * 9 + [None, "text"]),
        }
        envelope_overrides = {"event_type": None, "body": json.dumps(envelope)}
        rows.append(
            row
            | rng.choice(
                [{}, envelope_overrides] * 5
                + [{"body": rng.choice(MALFORMED_JSON)}, {"event_type": ""}]
            )
        )
    return rows


def _generate_objects(rng: random.Random) -> list[dict]:
    image = build.make_class_image(1)
    invalid_images = [
        None,
        b"",
        b"text",
        image[:-1],
        image + b"\0",
        build.encode_pgm(np.ones((8, 12))),
        b"P5\n0 8\n255\n",
    ]
    wide_image = build.encode_pgm(np.random.default_rng(0).integers(0, 256, (16, 24)))
    rows = [build.make_stored_object(f"{BASE_URL}hot.pgm", image, uid="n1")]
    for i, content in enumerate([*invalid_images, wide_image, *[ABSENT] * 52]):
        class_id = rng.randrange(7)
        content = (
            build.make_class_image(class_id, rng.choice([0, 90, 180, 220, 255]))
            if content is ABSENT
            else content
        )
        uid = rng.choice([f"n{class_id}"] * 6 + ["n2", "n99", None])
        rows.append(
            build.make_stored_object(
                f"{BASE_URL}{i}.pgm", content, rng.randrange(3) * DAY, uid
            )
        )
    return rows


def _generate_score_vectors(rng: random.Random) -> list[dict]:
    score_values = [0.0, 0.0, 0.29, 0.29, 0.7, -0.1, math.nan, None]
    vectors = [
        [
            rng.choice([None, None, 0.0]),
            *rng.choices(score_values, k=rng.choice([1, 3, 6, 6, 8])),
        ]
        for _ in range(80)
    ]
    return [
        {
            "event_id": f"scored-{i}",
            "scored_at": build.timestamp_at(i),
            "scores": scores,
        }
        for i, scores in enumerate([None, [], *vectors])
    ]


def write_edge_case_tables(tables: Tables, seed: int = 1) -> Tables:
    """Write each table as two files in random order. Tables that allow duplicates get some, skewed towards one row."""
    rng = random.Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return (
            rows + rng.choices(rows, k=20) + [rows[len(rows) // 2]] * (len(rows) // 2)
        )

    rows_by_table = {
        "fleet_messages": add_duplicates(_generate_messages(rng, enriched=False)),
        "enriched_messages": _generate_messages(rng, enriched=True),
        "weather_observations": add_duplicates(_generate_observations(rng)),
        "driver_assignments": _generate_assignments(rng),
        "storage_notifications": _generate_requests(rng),
        "cloud_events": add_duplicates(_generate_events(rng)),
        "stored_objects": _generate_objects(rng),
        "score_vectors": add_duplicates(_generate_score_vectors(rng)),
    }
    for table, rows in rows_by_table.items():
        rng.shuffle(rows)
        tables.add(table, rows[::2]).add(table, rows[1::2])
    return build.add_model(tables)
