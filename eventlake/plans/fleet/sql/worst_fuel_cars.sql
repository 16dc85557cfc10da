-- uses: compared_readings
WITH expectations AS (
    SELECT enqueued_at::DATE AS enqueue_date, car_id, fuel_efficiency::DOUBLE AS fuel,
        avg(fuel) OVER (PARTITION BY enqueue_date, weather_condition) AS expected
    FROM compared_readings
), cars AS (
    SELECT enqueue_date, car_id, count(*) AS readings, avg(fuel) AS fuel_avg, avg(expected) AS expected_avg
    FROM expectations WHERE car_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
)
SELECT enqueue_date,
    row_number() OVER (PARTITION BY enqueue_date ORDER BY round(fuel_avg - expected_avg, 6), car_id)::INT AS rank_no,
    car_id, readings, fuel_avg, expected_avg
FROM cars
QUALIFY rank_no <= 10
