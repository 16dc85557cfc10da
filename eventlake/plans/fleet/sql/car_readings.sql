-- The messages with a car and a pressure, numbered in each car's order.
-- uses: telemetry_readings
SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY enqueued_time, message_id) AS reading_no
FROM telemetry_readings
WHERE car_id <> '' AND sent_pressure IS NOT NULL
