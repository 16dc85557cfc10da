-- Every enriched message, leniently parsed.
WITH texts AS (
    SELECT *, try(decode(body)) AS txt FROM enriched_messages
), documents AS (
    SELECT *, CASE WHEN try(json_type(txt)) = 'OBJECT' AND NOT regexp_matches(
        regexp_replace(txt, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]') THEN txt END AS doc
    FROM texts
), numbers AS (
    SELECT *,
        try_cast(doc ->> '$.latitude' AS FLOAT) AS lat,
        try_cast(doc ->> '$.longitude' AS FLOAT) AS lon,
        try_cast(doc ->> '$.tirePressure' AS FLOAT) AS pressure,
        try_cast(doc ->> '$.fuelEfficiencyPercentage' AS FLOAT) AS fuel
    FROM documents
)
SELECT message_id, enqueued_time,
    make_timestamp(enqueued_time * 1000000) AS enqueued_at,
    time_bucket(INTERVAL 10 SECOND, enqueued_at) AS window_start,
    make_timestamp(epoch_us(landed_at)) AS landed_at,
    CASE WHEN regexp_full_match(doc ->> '$.id', ' *[+-]?[0-9]+ *') THEN try_cast(doc ->> '$.id' AS INT) END AS car_id,
    CASE WHEN isfinite(lat) THEN lat END AS latitude,
    CASE WHEN isfinite(lon) THEN lon END AS longitude,
    CASE WHEN isfinite(pressure) AND json_type(doc, '$.tirePressure') <> 'VARCHAR' THEN pressure END AS tire_pressure,
    CASE WHEN isfinite(fuel) AND json_type(doc, '$.fuelEfficiencyPercentage') <> 'VARCHAR' THEN fuel END
        AS fuel_efficiency,
    CASE WHEN json_type(doc, '$.temperature') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.temperature' AS BIGINT) END AS temperature,
    doc ->> '$.weatherCondition' AS weather_condition
FROM numbers
