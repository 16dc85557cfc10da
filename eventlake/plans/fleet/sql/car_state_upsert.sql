-- uses: car_readings
SELECT car_id, arg_max(message_id, reading_no) AS last_message_id, max(enqueued_at) AS last_seen_at,
    arg_max(tire_pressure, reading_no) AS tire_pressure, arg_max(fuel_efficiency, reading_no) AS fuel_efficiency,
    arg_max(lat, reading_no) FILTER (lat IS NOT NULL) AS latitude,
    arg_max(lon, reading_no) FILTER (lat IS NOT NULL) AS longitude,
    count(*) AS readings, count(*) FILTER (sent_pressure < 2) AS alarms
FROM car_readings
GROUP BY car_id
