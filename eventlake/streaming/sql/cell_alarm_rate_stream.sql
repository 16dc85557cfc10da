-- uses: telemetry_readings
WITH located AS (
    SELECT *, unnest(range(5)) AS minutes_back FROM telemetry_readings WHERE lat IS NOT NULL AND sent_pressure IS NOT NULL
)
SELECT date_trunc('minute', enqueued_at) - to_minutes(minutes_back) AS window_start,
    floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon,
    count(*) AS readings, count(*) FILTER (tire_pressure < 2) AS alarms, alarms / readings AS alarm_share
FROM located
WHERE epoch(window_start) + 300 <= (SELECT max(enqueued_time) - 60 FROM located)
GROUP BY window_start, cell_lat, cell_lon
