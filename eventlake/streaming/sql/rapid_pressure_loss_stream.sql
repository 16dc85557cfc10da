-- uses: car_readings
SELECT message_id, car_id, enqueued_at, tire_pressure,
    max(tire_pressure) OVER (PARTITION BY car_id ORDER BY enqueued_time RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING)
        AS recent_peak,
    tire_pressure < 2 AS already_low
FROM car_readings
QUALIFY recent_peak::DOUBLE - tire_pressure::DOUBLE > 0.5
