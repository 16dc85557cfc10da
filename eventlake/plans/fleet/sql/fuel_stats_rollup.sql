-- uses: compared_readings
WITH periods AS (
    SELECT grain, date_trunc(grain, enqueued_at) AS period_start, weather_condition, fuel_efficiency::DOUBLE AS fuel
    FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM compared_readings)
)
SELECT grain, period_start, weather_condition, count(*) AS readings,
    avg(fuel) AS fuel_avg, stddev_samp(fuel) AS fuel_stddev, min(fuel) AS fuel_min, max(fuel) AS fuel_max
FROM periods
GROUP BY grain, period_start, ROLLUP (weather_condition)
