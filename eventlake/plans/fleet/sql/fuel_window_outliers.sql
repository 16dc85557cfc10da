-- uses: compared_readings
SELECT message_id, car_id, window_start, weather_condition, fuel_efficiency, fuel_avg,
    CASE WHEN fuel_efficiency > fuel_avg THEN 'above' ELSE 'below' END AS direction
FROM compared_readings
WHERE fuel_efficiency <> fuel_avg
