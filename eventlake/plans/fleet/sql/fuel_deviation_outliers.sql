-- uses: compared_readings
SELECT message_id, car_id, window_start, weather_condition, fuel_efficiency, fuel_avg, fuel_stddev,
    (fuel_efficiency - fuel_avg) / nullif(fuel_stddev, 0) AS z_score
FROM compared_readings
WHERE abs(z_score) > 2
