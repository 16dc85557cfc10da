"""Conversion between JSON telemetry messages and typed readings.

``decode_telemetry`` is strict and rejects a body with a wrongly typed field. ``parse_readings`` is lenient
and only nulls that field.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import json
from eventlake.functions.geo import grid_index, parse_position
from eventlake.functions.numbers import text_to_float, text_to_int
from eventlake.operators.columns import compute_once

# Mapping from JSON key to column name, in wire order.
SENSOR_FIELDS = {
    "id": "car_id",
    "latitude": "latitude",
    "longitude": "longitude",
    "tirePressure": "tire_pressure",
    "fuelEfficiencyPercentage": "fuel_efficiency",
}
WEATHER_FIELDS = {"temperature": "temperature", "weatherCondition": "weather_condition"}
ENRICHED_FIELDS = SENSOR_FIELDS | WEATHER_FIELDS

# Fast path: nearly every body has its keys in wire order, with no whitespace or escapes. A body matching
# this pattern is known to be valid, and splitting it on quotes is about three times as fast as parsing it.
_TEXT = r'"[-.\w ]*+"'
_INTEGER = r"-?(?:0|[1-9]\d{0,17}+)"
_NUMBER = rf"{_INTEGER}(?:\.\d{{1,18}}+)?"
_COMPACT_BODY = (
    rf'\A\{{"id":{_TEXT},"latitude":{_TEXT},"longitude":{_TEXT},'
    rf'"tirePressure":{_NUMBER},"fuelEfficiencyPercentage":{_NUMBER}'
    rf'(?:,"temperature":{_INTEGER},"weatherCondition":{_TEXT})?\}}\z'
)


def _parse_compact_fields(tokens: Column) -> Column:
    """Extract the fields of a compact body that has been split on quotes."""

    def get_text(index: int) -> Column:
        return F.get(tokens, index)

    def get_number_text(index: int) -> Column:
        """Return the token without its leading colon and trailing comma or brace."""
        return F.substring(get_text(index), 2, F.octet_length(get_text(index)) - 2)

    return F.struct(
        get_text(3).alias("car_id"),
        get_text(7).alias("latitude"),
        get_text(11).alias("longitude"),
        get_number_text(14).cast("float").alias("tire_pressure"),
        get_number_text(16).cast("float").alias("fuel_efficiency"),
        get_number_text(18).cast("bigint").alias("temperature"),
        get_text(21).alias("weather_condition"),
        F.lit(None).cast("string").alias("error"),
    )


def _parse_object_fields(body: Column) -> Column:
    """Extract the readable fields of a parsed body, along with any strict validation error."""
    has_valid_types = json.is_integer_or_null(body["temperature"])
    for key in ("id", "latitude", "longitude", "weatherCondition"):
        has_valid_types &= json.fits_string(body[key])
    for key in ("tirePressure", "fuelEfficiencyPercentage"):
        has_valid_types &= (
            ~json.is_present(body[key]) | json.float_value(body[key]).isNotNull()
        )
    return F.struct(
        body["id"].try_cast("string").alias("car_id"),
        body["latitude"].try_cast("string").alias("latitude"),
        body["longitude"].try_cast("string").alias("longitude"),
        json.float_value(body["tirePressure"]).alias("tire_pressure"),
        json.float_value(body["fuelEfficiencyPercentage"]).alias("fuel_efficiency"),
        json.integer_value(body["temperature"]).alias("temperature"),
        body["weatherCondition"].try_cast("string").alias("weather_condition"),
        F.when(body.isNull(), "bad_json")
        .when(~has_valid_types, "bad_type")
        .alias("error"),
    )


@functools.cache
def _build_parse_columns() -> tuple[Column, Column, Column]:
    """Build the ``_pieces``, ``_compact`` and ``_sent`` expressions. Cached because this takes about a thousand JVM calls."""
    text = F.col("body").cast("string")
    # The lambda keeps the fallback parser out of whole-stage codegen. Otherwise the generated method would
    # exceed the JVM's JIT size limit, slowing down every row when only a few need the fallback.
    fallback = F.transform(
        F.array(json.parse_object(F.try_validate_utf8(text), ENRICHED_FIELDS)),
        _parse_object_fields,
    )[0]
    return (
        F.when(text.rlike(_COMPACT_BODY), F.split(text, '"')),
        F.when(F.col("_pieces").isNotNull(), _parse_compact_fields(F.col("_pieces"))),
        F.coalesce("_compact", fallback),
    )


def _parse_bodies(messages: DataFrame) -> DataFrame:
    """Add ``_sent``, a struct with the parsed fields of ``body`` and its ``error``."""
    tokens, compact, parsed = _build_parse_columns()
    df = messages.withColumn("_pieces", tokens).withColumn("_compact", compact)
    return compute_once(df, "_sent", parsed).drop("_pieces", "_compact")


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Add ``enqueued_at`` if it is missing. This broker timestamp is a reading's only event time."""
    if "enqueued_at" in messages.columns:
        return messages
    return messages.withColumn("enqueued_at", F.timestamp_seconds("enqueued_time"))


def decode_telemetry(
    messages: DataFrame, missing: str = "zero", with_weather: bool = False
) -> DataFrame:
    """Strictly decode each ``body`` into the sensor columns, ``pressure_sent`` and ``error``.

    ``error`` is ``'bad_json'`` unless the body is one UTF-8 JSON object, ``'bad_type'`` if a known field
    has the wrong type, and otherwise null. The decoded columns are null when it is set. An absent or null
    field defaults to ``''`` or 0, so a missing pressure triggers an alarm; ``missing='null'`` keeps it null.
    Weather fields are always validated, but returned only if ``with_weather`` is true.
    """
    if missing not in ("zero", "null"):
        raise ValueError(f"missing must be 'zero' or 'null', got {missing!r}")
    df = _parse_bodies(decode_envelope(messages))
    parsed = F.col("_sent")
    schema = df.schema["_sent"].dataType
    columns = {"pressure_sent": parsed["tire_pressure"].isNotNull()}
    for name in (ENRICHED_FIELDS if with_weather else SENSOR_FIELDS).values():
        default = F.lit("" if schema[name].dataType.typeName() == "string" else 0).cast(
            schema[name].dataType
        )
        columns[name] = (
            F.coalesce(parsed[name], default) if missing == "zero" else parsed[name]
        )
    decoded = {
        name: F.when(parsed["error"].isNull(), value) for name, value in columns.items()
    }
    return df.withColumns(decoded | {"error": parsed["error"]}).drop("_sent")


def well_formed(messages: DataFrame, missing: str = "zero") -> DataFrame:
    """Return the readings that decode successfully, including redeliveries."""
    return (
        decode_telemetry(messages, missing).where(F.col("error").isNull()).drop("error")
    )


def get_pressure_readings(messages: DataFrame) -> DataFrame:
    """Return the valid readings that have a car id and a pressure. Other missing fields stay null."""
    return well_formed(messages, missing="null").where(
        (F.col("car_id") != "") & F.col("pressure_sent")
    )


def deduplicate_messages(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``message_id`` and ``columns`` and drop redeliveries, which are exact duplicates.

    Duplicates are combined map-side before the shuffle, and the body isn't shuffled.
    """
    return readings.select("message_id", *columns).distinct()


def with_position(readings: DataFrame, cells_per_degree: int = 1) -> DataFrame:
    """Add ``position`` and its grid cell ``cell_lat, cell_lon``. All are null without a valid position."""
    located_readings = compute_once(
        readings, "position", parse_position(F.col("latitude"), F.col("longitude"))
    )
    return located_readings.withColumns(
        {
            f"cell_{axis}": grid_index(F.col("position")[axis], cells_per_degree)
            for axis in ("lat", "lon")
        }
    )


def parse_readings(messages: DataFrame) -> DataFrame:
    """Leniently parse enriched messages. Every row is kept, and unparseable fields become null.

    The car id becomes an integer, so ``'007'`` and ``'7'`` are equal, and the coordinates become floats.
    """
    parsed = F.col("_sent")
    columns = {name: parsed[name] for name in ENRICHED_FIELDS.values()} | {
        "car_id": text_to_int(parsed["car_id"]),
        "latitude": text_to_float(parsed["latitude"]),
        "longitude": text_to_float(parsed["longitude"]),
    }
    return (
        _parse_bodies(decode_envelope(messages))
        .withColumns(columns)
        .drop("_sent", "body")
    )


def message_text(fields: dict[str, str]) -> Column:
    """Serialize a row to JSON. ``fields`` maps each JSON key, in wire order, to its column."""
    return json.json_object(**{key: F.col(column) for key, column in fields.items()})


def encode_messages(df: DataFrame, payload: Column) -> DataFrame:
    """Encode rows as messages: add ``payload`` as the binary ``body`` and derive ``enqueued_time`` from ``enqueued_at``."""
    return df.withColumns(
        {"body": payload.cast("binary"), "enqueued_time": F.unix_seconds("enqueued_at")}
    )
