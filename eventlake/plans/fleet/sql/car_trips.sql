-- uses: car_spells
WITH legs AS (
    SELECT message_id, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(lat - lag(lat) OVER trip) / 2) ** 2
        + cos(radians(lat)) * cos(radians(lag(lat) OVER trip)) * sin(radians(lon - lag(lon) OVER trip) / 2) ** 2
    ))) AS km
    FROM car_spells WHERE lat IS NOT NULL
    WINDOW trip AS (PARTITION BY car_id, trip_no ORDER BY reading_no)
)
SELECT car_id, trip_no, min(enqueued_at) AS started_at, max(enqueued_at) AS ended_at, count(*) AS readings,
    count(*) FILTER (tire_pressure < 2) AS alarms, avg(sent_fuel::DOUBLE) AS fuel_avg,
    coalesce(sum(km) FILTER (km <= 1), 0) AS distance_km
FROM car_spells LEFT JOIN legs USING (message_id)
GROUP BY ALL
