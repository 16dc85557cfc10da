-- uses: telemetry_readings, complete_observations
SELECT r.cell_lat, r.cell_lon, observed_at AS last_observed_at, count(*) AS readings,
    count(DISTINCT nullif(car_id, '')) AS cars, min(enqueued_at) AS first_missed_at, max(enqueued_at) AS last_missed_at
FROM (SELECT *, floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon FROM telemetry_readings WHERE lat IS NOT NULL) r
ASOF LEFT JOIN complete_observations o
    ON r.cell_lat = o.cell_lat AND r.cell_lon = o.cell_lon AND r.enqueued_at >= o.observed_at
WHERE observed_at IS NULL OR enqueued_at >= observed_at + INTERVAL 2 HOUR
GROUP BY ALL
