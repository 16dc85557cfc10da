"""Tests for profiling payloads by JSON layout. All payloads are synthetic, including the corrupted ones."""

import collections
import json
import random
from unittest import mock

import pyarrow as pa

from eventlake.plans import census
from tests.builders import timestamp_at, values

SCHEMA = pa.schema(
    {"feed": pa.string(), "payload": pa.binary(), "seen_at": pa.timestamp("us", "UTC")}
)


def build_payload_table(rows: list[tuple]) -> pa.Table:
    timestamped_rows = [
        (feed, payload, None if second is None else timestamp_at(second))
        for feed, payload, second in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in timestamped_rows], SCHEMA
    )


def generate_json_value(rng: random.Random, depth: int):
    kind = rng.choice(["object", "array", "scalar"]) if depth else "scalar"
    if kind == "object":
        return {
            key: generate_json_value(rng, depth - 1)
            for key in rng.sample(["a", "b", "a.b"], rng.randrange(3))
        }
    if kind == "array":
        return [generate_json_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    return rng.choice([0, 1.0, True, False, None, "", "a"])


def test_field_paths_are_extracted_once_per_layout(monkeypatch):
    payload_fields_spy = mock.Mock(wraps=census.payload_fields)
    monkeypatch.setattr(census, "payload_fields", payload_fields_spy)
    valid_rows = [
        ("feed", json.dumps({"id": str(i), "at": [i] * i}).encode(), i)
        for i in range(1, 101)
    ]
    truncated_rows = [
        (feed, payload[:-1], second) for feed, payload, second in valid_rows[:30]
    ]
    (counts,) = census.count_layouts(
        build_payload_table(valid_rows + truncated_rows).to_batches()
    )
    assert sorted(counts["count"].to_pylist()) == [30, 100]
    assert payload_fields_spy.call_count == 2


def test_field_profile_matches_row_by_row_counts(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1500"})
    rng = random.Random(0)
    payloads = [
        None,
        b"",
        b"null",
        b"[]",
        b"{}",
        b"{}{}",
        b"\xef\xbb\xbf{}",
        b'{"a":"\xff"}',
        b'{"a":-Infinity}',
    ]
    payloads += [
        b'{"\\ud800":1}',
        b'{"?":1}',
        b'{"":{"":1}}',
        b'{"a":1,"a":{}}',
        b'{"a":' + b"9" * 5000 + b"}",
    ]
    payloads += [
        b'{"a":[{},{"c":1}],"b":[{}]}',
        b'{"a":[{}],"b":[{"c":1},{}]}',
        b'{"d":' * 600 + b"1" + b"}" * 600,
    ]
    payloads += [
        json.dumps({key: generate_json_value(rng, 3) for key in "ab"}).encode()
        for _ in range(1000)
    ]
    rows = [
        (feed, payload, rng.choice([None, i]))
        for i, payload in enumerate(payloads * 2)
        for feed in "xy"
    ]
    rows.append(("untimed", b"{}", None))

    seconds_by_field = collections.defaultdict(list)
    feed_totals = collections.Counter(feed for feed, _, _ in rows)
    for feed, payload, second in rows:
        for field in census.payload_fields(payload):
            seconds_by_field[feed, *field].append(second)
    expected = []
    for key, seconds in sorted(seconds_by_field.items()):
        non_null_seconds = [second for second in seconds if second is not None] or [
            None
        ]
        expected.append(
            (
                *key,
                len(seconds),
                len(seconds) / feed_totals[key[0]],
                min(non_null_seconds),
                max(non_null_seconds),
            )
        )

    profile_df = census.profile_fields(spark.createDataFrame(build_payload_table(rows)))
    assert values(profile_df, *profile_df.columns) == expected


def test_empty_feeds_return_empty_profile(spark, tables):
    assert census.payload_field_census(spark, tables.path).isEmpty()
