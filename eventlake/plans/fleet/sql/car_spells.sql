-- Each car's readings with the number of their trip.
-- uses: car_readings
SELECT *, sum(is_start::INT) OVER (PARTITION BY car_id ORDER BY reading_no)::INT AS trip_no
FROM (
    SELECT *, coalesce(enqueued_time - lag(enqueued_time) OVER (PARTITION BY car_id ORDER BY reading_no) > 300, true)
        AS is_start
    FROM car_readings
)
