-- uses: car_readings
WITH low AS (
    SELECT *, reading_no - row_number() OVER (PARTITION BY car_id ORDER BY reading_no) AS island
    FROM car_readings WHERE tire_pressure < 2
), episodes AS (
    SELECT car_id, arg_min(message_id, reading_no) AS first_message_id, min(enqueued_at) AS started_at,
        max(enqueued_at) AS last_low_at, max(reading_no) AS last_no, count(*) AS readings,
        min(tire_pressure) AS min_pressure
    FROM low GROUP BY car_id, island
)
SELECT e.car_id, first_message_id, started_at, last_low_at, n.enqueued_at AS recovered_at, readings, min_pressure
FROM episodes e LEFT JOIN car_readings n ON n.car_id = e.car_id AND n.reading_no = e.last_no + 1
