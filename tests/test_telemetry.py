"""Tests for decoding, encoding, alarms and enrichment of individual readings. Malformed bodies are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlake.functions.time import HOUR
from eventlake.operators.fleet import alarms, drivers, fuel, telemetry, weather
from tests.builders import (
    ABSENT,
    make_assignment,
    make_dataframe,
    make_message,
    make_observation,
    values,
)
from tests.compare import assert_same_rows


def messages(spark, *rows):
    return make_dataframe(spark, "fleet_messages", list(rows))


def test_strict_decoding_reports_error_reason(spark):
    expected_errors = {
        None: "bad_json",
        "": "bad_json",
        "null": "bad_json",
        "[{}]": "bad_json",
        "{'id':'3'}": "bad_json",
        '{"tirePressure":NaN}': "bad_json",
        '{"tirePressure":01}': "bad_json",
        b'{"id":"\xff"}': "bad_json",
        '{"id":3}': "bad_type",
        '{"latitude":{}}': "bad_type",
        '{"tirePressure":"2.5"}': "bad_type",
        '{"tirePressure":true}': "bad_type",
        '{"fuelEfficiencyPercentage":1e39}': "bad_type",
        '{"temperature":12.5}': "bad_type",
        "{}": None,
        '{"ID":3,"id":null,"other":{"id":4}}': None,
        '\n{ "tirePressure" : 1e-3 }\n': None,
    }
    decoded = telemetry.decode_telemetry(
        messages(
            spark,
            *(make_message(i, body=body) for i, body in enumerate(expected_errors)),
        )
    )
    assert values(decoded, "message_id", "error") == list(
        enumerate(expected_errors.values())
    )
    assert values(
        decoded.dropna(subset="error").select("car_id").distinct(), "car_id"
    ) == [None]


def test_missing_pressure_raises_alarm_unless_decoded_as_null(spark):
    missing_pressure_df = messages(spark, make_message(1, body='{"id":"3"}'))
    alarms_df = alarms.low_pressure_alarms(telemetry.well_formed(missing_pressure_df))
    assert values(alarms_df, "latitude", "tire_pressure", "pressure_sent") == [
        ("", 0, False)
    ]
    assert alarms.low_pressure_alarms(
        telemetry.well_formed(missing_pressure_df, missing="null")
    ).isEmpty()
    with pytest.raises(ValueError, match="missing"):
        telemetry.decode_telemetry(missing_pressure_df, missing="skip")


def test_pressure_threshold_is_exclusive_and_compared_as_float32(spark):
    pressures = [1.99, 2.0, 1.99999998, 1.8]
    readings = telemetry.well_formed(
        messages(spark, *(make_message(i, pressure=p) for i, p in enumerate(pressures)))
    )
    assert values(alarms.low_pressure_alarms(readings), "message_id") == [0, 3]
    assert (
        values(alarms.low_pressure_alarms(readings, threshold=1.8), "message_id") == []
    )


TEXTS = st.text(st.characters(codec="ascii"), max_size=6) | st.sampled_from(
    ["$1", "é", "47.5"]
)
NUMBERS = st.integers(-(10**20), 10**20) | st.floats(-1000, 1000)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(TEXTS, TEXTS, NUMBERS, NUMBERS, st.booleans()),
        min_size=40,
        max_size=60,
    )
)
def test_compact_and_padded_json_decode_identically(spark, samples):
    compact = [
        make_message(
            i,
            0,
            car_id,
            pressure,
            number,
            (text, car_id),
            *((text, number) if has_weather else (ABSENT, ABSENT)),
        )
        for i, (car_id, text, pressure, number, has_weather) in enumerate(samples)
    ]
    padded = [row | {"body": b" " + row["body"]} for row in compact]
    compact_df, padded_df = (
        telemetry.decode_telemetry(messages(spark, *rows), "null", True)
        for rows in (compact, padded)
    )
    assert_same_rows(compact_df.drop("body"), padded_df.drop("body"))


def test_lenient_parsing_nulls_only_invalid_fields(spark):
    raw_df = messages(
        spark,
        make_message(1, car=" 007 ", position=("", "1e2"), fuel="n/a", condition=""),
        make_message(2, car="7.0", position=("1f", "NaN"), condition="Rain "),
        make_message(3, car="2147483648", position=("55,1", "-181")),
        make_message(4, body='{"id":"7","latitude":"1",'),
    )
    columns = [
        "message_id",
        "car_id",
        "latitude",
        "longitude",
        "fuel_efficiency",
        "weather_condition",
    ]
    assert values(telemetry.parse_readings(raw_df), *columns) == [
        (1, 7, None, 100, None, ""),
        (2, None, None, None, 50, "Rain "),
        (3, None, None, -181, 50, None),
        (4, None, None, None, None, None),
    ]


def test_encode_decode_round_trip_is_lossless(spark, sample_dir):
    columns = ["message_id", "enqueued_at", *telemetry.SENSOR_FIELDS.values()]
    readings = telemetry.well_formed(
        spark.read.parquet(f"{sample_dir}/fleet_messages.parquet")
    ).select(*columns)
    encoded = telemetry.encode_messages(
        readings, telemetry.message_text(telemetry.SENSOR_FIELDS)
    )
    decoded = telemetry.decode_telemetry(
        encoded.select("message_id", "enqueued_time", "body")
    )
    assert_same_rows(decoded.select(*columns), readings)


def test_enrich_weather_uses_latest_observation_under_two_hours_old(spark):
    observations = [
        make_observation(1, HOUR),
        make_observation(2, HOUR, "snow"),
        make_observation(3, HOUR + 5, None),
    ]
    observations += [make_observation(4, 0, "clear", position=(-0.9, -0.1))]
    history = weather.WeatherHistory(
        make_dataframe(spark, "weather_observations", observations)
    )
    rows = [
        make_message(i, second)
        for i, second in enumerate([HOUR - 1, HOUR, 3 * HOUR - 1, 3 * HOUR])
    ]
    rows += [
        make_message(4, position=("-0.5", "-0.5"), condition="indoor"),
        make_message(5, position=("+1", "2")),
    ]
    enriched = weather.enrich_weather(
        telemetry.well_formed(messages(spark, *rows)), history
    )
    assert values(enriched, "message_id", "status", "weather_condition") == [
        (0, "no_weather", None),
        (1, "enriched", "snow"),
        (2, "enriched", "snow"),
        (3, "no_weather", None),
        (4, "enriched", "clear"),
        (5, "no_position", None),
    ]


def test_failed_weather_call_affects_only_its_row_and_is_not_retried(spark):
    call_count = spark.sparkContext.accumulator(0)

    def fake_weather_service(request):
        call_count.add(1)
        responses = {
            "fine": (200, b'{"temperature":3,"weatherCondition":"snow"}'),
            "refused": (404, '{"temperature":3}'),
            "garbled": (200, '{"temperature":"warm","weatherCondition":"snow"}'),
            "empty": (200, None),
        }
        return responses[json.loads(request)["id"]]

    car_ids = ["fine", "refused", "garbled", "empty", "raises"]
    readings = telemetry.well_formed(
        messages(
            spark, *(make_message(i, car=car_id) for i, car_id in enumerate(car_ids))
        )
    )
    responses_df = weather.call_weather_service(
        readings, lambda: fake_weather_service
    ).where(F.col("status") > 0)
    assert {
        row.car_id: (row.status, row.temperature, row.weather_condition)
        for row in responses_df.collect()
    } == {
        "fine": (200, 3, "snow"),
        "refused": (404, None, None),
        "garbled": (502, None, None),
        "empty": (502, None, None),
        "raises": (500, None, None),
    }
    assert call_count.value == len(car_ids)


def test_routing_emits_wire_format_and_raises_alarms_without_weather(spark):
    history = weather.WeatherHistory(
        make_dataframe(spark, "weather_observations", [make_observation(1, 0)])
    )
    unmatched_message = make_message(2, car='ä"', pressure=1, position=("3", "3"))
    raw_df = messages(
        spark,
        make_message(1, condition="indoor"),
        unmatched_message,
        make_message(3, body="{"),
    )
    routed = alarms.route_telemetry(raw_df, history)
    assert values(routed, "message_id", "topic", "reason", "body") == [
        (1, "enriched", None, make_message(1, temperature=5, condition="rain")["body"]),
        (2, "alarms", None, '{"ID":"ä\\"","Type":"LowTirePressue"}'.encode()),
        (2, "rejects", "no_weather", unmatched_message["body"]),
        (3, "rejects", "bad_body", b"{"),
    ]


def test_enrich_driver_uses_assignment_as_of_reading_time(spark):
    assignments = [
        make_assignment(1, 10, 100),
        make_assignment(2, 10, 200),
        make_assignment(3, 20, None),
        make_assignment(4, 0, 9, "007"),
    ]
    readings = telemetry.well_formed(
        messages(spark, *(make_message(second, second) for second in (9, 10, 19, 20)))
    )
    enriched = drivers.enrich_driver(
        readings, make_dataframe(spark, "driver_assignments", assignments)
    )
    assert values(enriched, "message_id", "assignment_id", "driver_id") == [
        (9, None, None),
        (10, 2, 200),
        (19, 2, 200),
        (20, 3, None),
    ]


def test_fuel_outliers_use_own_window_and_exceeded_means_use_all_windows(spark):
    rows = [
        (0, 10, "rain"),
        (9, 30, "rain"),
        (10, 50, "rain"),
        (19, 70, "rain"),
        (1, 99, None),
        (2, 5, "snow"),
    ]
    readings = telemetry.parse_readings(
        messages(
            spark,
            *(
                make_message(second, second, fuel=value, condition=condition)
                for second, value, condition in rows
            ),
        )
    )
    assert values(fuel.filter_fuel_outliers(readings), "fuel_efficiency") == [30, 70]
    assert values(
        fuel.filter_fuel_outliers(readings, direction="below"), "fuel_efficiency"
    ) == [10, 50]
    pairs = fuel.join_exceeded_means(readings, fuel.fuel_stats(readings))
    assert values(pairs, "fuel_efficiency", "fuel_avg") == [
        (30, 20),
        (50, 20),
        (70, 20),
        (70, 60),
    ]
    assert values(fuel.means_beaten(readings), "fuel_efficiency", "means_beaten") == [
        (30, 1),
        (50, 1),
        (70, 2),
    ]
