-- uses: car_readings
WITH steps AS (
    SELECT car_id, tire_pressure, lag(tire_pressure) OVER (PARTITION BY car_id ORDER BY reading_no) AS earlier
    FROM car_readings
)
SELECT threshold, count(car_id) AS alarms,
    count(car_id) FILTER (earlier IS NULL OR earlier >= threshold) AS episodes, count(DISTINCT car_id) AS cars
FROM (SELECT unnest(range(4, 13)) / 4 AS threshold) LEFT JOIN steps ON tire_pressure < threshold
GROUP BY ALL
