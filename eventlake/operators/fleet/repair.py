"""Recovery of rejected telemetry: type coercion of body fields and nearest-neighbour weather lookup across cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import json
from eventlake.functions.geo import (
    EARTH_RADIUS_KM,
    PLAIN_DECIMAL_PATTERN,
    distance_km,
    is_valid_position,
)
from eventlake.functions.time import period_start, periods_between, add_seconds
from eventlake.operators.fleet.telemetry import SENSOR_FIELDS
from eventlake.operators.fleet.weather import MAX_AGE_SECONDS, REPORT_COLUMNS
from eventlake.operators.lookup import Lookup

MAX_DISTANCE_KM = 100.0


def repair_body(body: Column) -> Column:
    """Coerce the sensor fields of a JSON body to their expected types and drop all others, including weather.

    Integer ids and numeric coordinates become strings, and quoted measurements become numbers. Bodies that
    aren't JSON objects and sensor fields that are invalid in any other way are left unchanged.
    """

    def quote(text: Column) -> Column:
        return F.concat(F.lit('"'), text, F.lit('"'))

    def coerce_id(value: Column) -> Column:
        # Integers wider than 64 bits parse as DECIMAL, but so does 7.0, which must not count as an integer.
        is_integer = F.schema_of_variant(value).rlike(
            r"\A(BIGINT|DECIMAL\((19|[23][0-9]),0\))"
        )
        return F.when(is_integer, quote(F.to_json(value)))

    def coerce_coordinate(value: Column) -> Column:
        type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
        without_exponent = F.regexp_replace(
            F.format_string("%.30f", value.try_cast("double")), r"\.?0+\z", ""
        )
        decimal_text = F.when(
            type_name.isin("BIGINT", "DECIMAL"), F.to_json(value)
        ).when(type_name == "DOUBLE", without_exponent)
        return quote(decimal_text)

    def coerce_measurement(value: Column) -> Column:
        text = json.string_value(value)
        return F.when(
            text.rlike(PLAIN_DECIMAL_PATTERN),
            F.regexp_replace(text, r"\A(-?)0+(?=[0-9])", "$1"),
        )

    def rebuild_body(fields: Column) -> Column:
        converters = zip(
            SENSOR_FIELDS,
            (
                coerce_id,
                coerce_coordinate,
                coerce_coordinate,
                coerce_measurement,
                coerce_measurement,
            ),
        )
        members = (
            F.concat(
                F.lit(f'"{key}":'),
                F.coalesce(convert(fields[key]), F.to_json(fields[key])),
            )
            for key, convert in converters
        )
        return F.when(
            fields.isNotNull(),
            F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}")).cast("binary"),
        )

    parsed = json.parse_object(F.try_validate_utf8(body.cast("string")), SENSOR_FIELDS)
    return F.coalesce(F.transform(F.array(parsed), rebuild_body)[0], body)


def find_nearest_reports(
    located_readings: DataFrame,
    observations: DataFrame,
    max_distance_km: float = MAX_DISTANCE_KM,
    max_age_seconds: int = MAX_AGE_SECONDS,
) -> DataFrame:
    """Return the nearest recent report within ``max_distance_km``, and its ``distance_km``, per matched ``message_id``.

    Ties are broken by latest observation, then highest id. The spatial join uses a 3D grid with cells twice as wide
    as the search radius, which needs no special handling at the poles or the antimeridian. Each report is replicated
    to the cells (at most eight) and periods (at most two) it overlaps, so a reading joins only on its own cell and period.
    """
    cell_size_km = 2 * max_distance_km
    join_keys = ["x", "y", "z", "period"]
    complete_observations = observations.dropna(subset=["observed_at", *REPORT_COLUMNS])
    reports = complete_observations.where(
        is_valid_position(F.col("latitude"), F.col("longitude"))
    ).select(
        F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).alias(
            "station"
        ),
        "observed_at",
        *REPORT_COLUMNS,
    )
    expires_at = add_seconds("observed_at", max_age_seconds)
    indexed_reports = reports.distinct().withColumn(
        "period", F.explode(periods_between("observed_at", expires_at, max_age_seconds))
    )
    for axis, km in zip(join_keys, _to_cartesian(F.col("station"))):
        indexed_reports = indexed_reports.withColumn(
            axis,
            F.explode(
                F.sequence(
                    F.floor(km / cell_size_km - 0.5), F.floor(km / cell_size_km + 0.5)
                )
            ),
        )

    cell_indices = (
        F.floor(km / cell_size_km).alias(axis)
        for axis, km in zip(join_keys, _to_cartesian(F.col("position")))
    )
    period = F.unix_seconds(period_start("enqueued_at", max_age_seconds)).alias(
        "period"
    )
    readings = located_readings.dropna(subset="position").select(
        "message_id", "enqueued_at", "position", *cell_indices, period
    )
    distance = distance_km(F.col("position"), F.col("station"))
    is_recent = (F.col("observed_at") <= F.col("enqueued_at")) & (
        F.col("enqueued_at") < expires_at
    )
    ranking_key = F.struct(-distance, "observed_at", "observation_id")
    candidates = Lookup(indexed_reports, join_keys).join(
        readings, where=is_recent & (distance <= max_distance_km)
    )
    nearest = F.max_by(
        F.struct(*REPORT_COLUMNS, distance.alias("distance_km")), ranking_key
    )
    return (
        candidates.groupBy("message_id")
        .agg(nearest.alias("best"))
        .select("message_id", "best.*")
    )


def _to_cartesian(position: Column) -> list[Column]:
    lat = F.radians(position["lat"])
    lon = F.radians(position["lon"])
    return [
        EARTH_RADIUS_KM * component
        for component in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    ]
