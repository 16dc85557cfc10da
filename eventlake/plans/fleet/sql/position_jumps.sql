-- uses: telemetry_readings
WITH steps AS (
    SELECT *, lag(lat) OVER route AS last_lat, lag(lon) OVER route AS last_lon,
        (enqueued_time - lag(enqueued_time) OVER route) / 3600 AS hours_since
    FROM telemetry_readings WHERE car_id <> '' AND lat IS NOT NULL
    WINDOW route AS (PARTITION BY car_id ORDER BY enqueued_time, message_id)
), distances AS (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(
            sin(radians(lat - last_lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(last_lat)) * sin(radians(lon - last_lon) / 2) ** 2
        ))) AS km,
        km > 1 + 250 * hours_since AS is_jump
    FROM steps
)
SELECT car_id, count(*) AS positions, count(*) FILTER (is_jump) AS jumps,
    count(*) FILTER (is_jump AND (floor(lat) <> floor(last_lat) OR floor(lon) <> floor(last_lon))) AS cell_changes,
    max(km) FILTER (is_jump) AS longest_jump_km
FROM distances
GROUP BY car_id
HAVING jumps > 0
