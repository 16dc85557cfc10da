-- Every raw delivery, strictly decoded. DuckDB's parser also accepts NaN and trailing commas.
WITH texts AS (
    SELECT *, try(decode(body)) AS txt FROM fleet_messages
), documents AS (
    SELECT *, CASE WHEN try(json_type(txt)) = 'OBJECT' AND NOT regexp_matches(
        regexp_replace(txt, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]') THEN txt END AS doc
    FROM texts
), checked AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN json_type(doc, '$.id') NOT IN ('VARCHAR', 'NULL')
            OR json_type(doc, '$.latitude') NOT IN ('VARCHAR', 'NULL')
            OR json_type(doc, '$.longitude') NOT IN ('VARCHAR', 'NULL')
            OR json_type(doc, '$.weatherCondition') NOT IN ('VARCHAR', 'NULL')
            OR json_type(doc, '$.temperature') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
            OR json_type(doc, '$.tirePressure') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
            OR json_type(doc, '$.fuelEfficiencyPercentage') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
            OR isinf(try_cast(doc ->> '$.tirePressure' AS FLOAT))
            OR isinf(try_cast(doc ->> '$.fuelEfficiencyPercentage' AS FLOAT)) THEN 'bad_type'
    END AS error
    FROM documents
), fields AS (
    SELECT message_id, publisher, enqueued_time, error,
        make_timestamp(enqueued_time * 1000000) AS enqueued_at,
        make_timestamp(epoch_us(landed_at)) AS landed_at,
        CASE WHEN error IS NULL THEN coalesce(doc ->> '$.id', '') END AS car_id,
        CASE WHEN error IS NULL THEN coalesce(doc ->> '$.latitude', '') END AS latitude,
        CASE WHEN error IS NULL THEN coalesce(doc ->> '$.longitude', '') END AS longitude,
        CASE WHEN error IS NULL THEN try_cast(doc ->> '$.tirePressure' AS FLOAT) END AS sent_pressure,
        CASE WHEN error IS NULL THEN try_cast(doc ->> '$.fuelEfficiencyPercentage' AS FLOAT) END AS sent_fuel
    FROM checked
)
SELECT *,
    CASE WHEN error IS NULL THEN coalesce(sent_pressure, 0) END::FLOAT AS tire_pressure,
    CASE WHEN error IS NULL THEN coalesce(sent_fuel, 0) END::FLOAT AS fuel_efficiency,
    regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') AND abs(try_cast(latitude AS DOUBLE)) <= 90
        AND regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?') AND abs(try_cast(longitude AS DOUBLE)) <= 180
        AS has_position,
    CASE WHEN has_position THEN try_cast(latitude AS DOUBLE) END AS lat,
    CASE WHEN has_position THEN try_cast(longitude AS DOUBLE) END AS lon
FROM fields
