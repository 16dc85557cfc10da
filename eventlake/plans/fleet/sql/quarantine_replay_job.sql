-- uses: deliveries_with_weather
WITH texts AS (
    SELECT DISTINCT message_id, enqueued_at, outcome AS reason, error, txt
    FROM deliveries_with_weather
    JOIN (SELECT DISTINCT message_id, try(decode(body)) AS txt FROM fleet_messages) USING (message_id)
    WHERE outcome <> 'enriched'
), documents AS (
    SELECT *, CASE WHEN error IS DISTINCT FROM 'bad_json' THEN txt END AS doc FROM texts
), checked AS (
    SELECT *, CASE
        WHEN doc IS NULL
            OR json_type(doc, '$.id') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'NULL')
            OR list_bool_or([json_type(doc, p) IN ('OBJECT', 'ARRAY', 'BOOLEAN')
                FOR p IN ['$.latitude', '$.longitude', '$.tirePressure', '$.fuelEfficiencyPercentage']])
            OR list_bool_or([isinf(try_cast(json_extract_string(doc, p) AS FLOAT))
                    OR json_type(doc, p) = 'VARCHAR'
                    AND NOT regexp_full_match(json_extract_string(doc, p), '-?[0-9]+(\.[0-9]+)?')
                FOR p IN ['$.tirePressure', '$.fuelEfficiencyPercentage']]) THEN NULL
        ELSE doc
    END AS mended
    FROM documents
), located AS (
    SELECT *, [CASE WHEN json_type(mended, p) <> 'VARCHAR'
                OR regexp_full_match(json_extract_string(mended, p), '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(json_extract_string(mended, p) AS DOUBLE) END FOR p IN ['$.latitude', '$.longitude']] AS point
    FROM checked
), distances AS (
    SELECT message_id, observation_id, observed_at, weather_condition, 2 * 6371 * asin(least(1, sqrt(
            sin(radians(latitude - point[1]) / 2) ** 2
            + cos(radians(point[1])) * cos(radians(latitude)) * sin(radians(longitude - point[2]) / 2) ** 2
        ))) AS distance_km
    FROM (SELECT * FROM located WHERE abs(point[1]) <= 90 AND abs(point[2]) <= 180)
    JOIN (
        SELECT * FROM weather_observations
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND temperature IS NOT NULL AND weather_condition IS NOT NULL
    ) ON epoch_us(observed_at) <= epoch_us(enqueued_at) AND epoch_us(enqueued_at) < epoch_us(observed_at) + 7200000000
), nearest AS (
    SELECT * FROM distances WHERE distance_km <= 100
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY distance_km, observed_at DESC, observation_id DESC) = 1
)
SELECT message_id, reason,
    CASE
        WHEN mended IS NULL THEN 'bad_body'
        WHEN observation_id IS NOT NULL THEN 'recovered'
        WHEN abs(point[1]) <= 90 AND abs(point[2]) <= 180 THEN 'no_weather'
        ELSE 'no_position'
    END AS outcome,
    CASE WHEN mended IS NOT NULL THEN coalesce(mended ->> '$.id', '') END AS car_id,
    reason = 'bad_body' AND mended IS NOT NULL AND coalesce(try_cast(mended ->> '$.tirePressure' AS FLOAT), 0) < 2
        AS new_alarm,
    observation_id, weather_condition, distance_km
FROM located LEFT JOIN nearest USING (message_id)
