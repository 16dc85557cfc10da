-- uses: car_spells
SELECT car_id, max(enqueued_at) AS last_seen_at, min(enqueued_at) AS active_since, count(*) AS readings,
    arg_max(tire_pressure, reading_no) AS last_pressure, last_pressure < 2 AS left_low
FROM car_spells
GROUP BY car_id, trip_no
HAVING max(enqueued_time) <= (SELECT max(enqueued_time) - 360 FROM car_spells)
