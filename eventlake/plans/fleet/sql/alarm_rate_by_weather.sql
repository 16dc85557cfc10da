-- uses: readings_with_weather
SELECT weather_condition, temperature_band, count(*) AS readings, count(*) FILTER (tire_pressure < 2) AS alarms,
    count(DISTINCT car_id) FILTER (tire_pressure < 2 AND car_id <> '') AS alarmed_cars, alarms / readings AS alarm_share
FROM (SELECT *, (floor(temperature / 5) * 5)::INT AS temperature_band FROM readings_with_weather WHERE status = 'enriched')
GROUP BY CUBE (weather_condition, temperature_band)
HAVING count(*) > 0
