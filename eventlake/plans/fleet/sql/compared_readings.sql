-- The enriched readings that have a condition and an efficiency, with their window's statistics.
-- uses: enriched_readings
SELECT *, avg(fuel_efficiency::DOUBLE) OVER own AS fuel_avg, stddev_samp(fuel_efficiency::DOUBLE) OVER own AS fuel_stddev
FROM enriched_readings
WHERE weather_condition IS NOT NULL AND fuel_efficiency IS NOT NULL
WINDOW own AS (PARTITION BY window_start, weather_condition)
