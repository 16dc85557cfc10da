-- uses: enriched_readings
SELECT window_start, weather_condition, count(*) AS readings,
    avg(fuel_efficiency::DOUBLE) AS fuel_avg, stddev_samp(fuel_efficiency::DOUBLE) AS fuel_stddev,
    count(DISTINCT landed_at::DATE)::INT AS loads, max(landed_at::DATE) AS last_load_date
FROM enriched_readings
GROUP BY ALL
