-- uses: car_readings
WITH points AS (
    SELECT car_id, enqueued_time, tire_pressure::DOUBLE AS pressure,
        (enqueued_time - max(enqueued_time) OVER (PARTITION BY car_id)) / 86400 AS day_offset
    FROM car_readings
), fits AS (
    SELECT car_id, count(*) AS readings,
        CASE WHEN min(pressure) = max(pressure) THEN 0 ELSE regr_slope(pressure, day_offset) END AS slope_per_day,
        avg(pressure) - slope_per_day * avg(day_offset) AS fitted_pressure
    FROM points GROUP BY car_id HAVING max(enqueued_time) - min(enqueued_time) >= 3600
)
SELECT *, CASE WHEN fitted_pressure <= 2 THEN 0 WHEN slope_per_day < 0 THEN (2 - fitted_pressure) / slope_per_day END
    AS days_to_alarm
FROM fits
