-- uses: car_readings
SELECT car_id, arg_min(message_id, reading_no) AS first_message_id, min(enqueued_at) AS started_at,
    max(enqueued_at) AS ended_at, count(*) AS readings, tire_pressure, fuel_efficiency
FROM (
    SELECT *, reading_no - row_number() OVER (PARTITION BY car_id, tire_pressure, fuel_efficiency ORDER BY reading_no)
        AS island
    FROM car_readings
)
GROUP BY car_id, tire_pressure, fuel_efficiency, island
HAVING count(*) >= 5
