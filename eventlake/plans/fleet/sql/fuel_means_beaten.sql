-- uses: compared_readings, fuel_window_stats
WITH means AS (
    SELECT DISTINCT weather_condition, fuel_avg,
        count(*) OVER (PARTITION BY weather_condition ORDER BY fuel_avg) AS means_beaten,
        count(*) OVER (PARTITION BY weather_condition) AS means_total
    FROM fuel_window_stats WHERE fuel_avg IS NOT NULL
)
SELECT message_id, r.weather_condition, fuel_efficiency, means_beaten, means_total, m.fuel_avg AS highest_mean_beaten
FROM compared_readings r
ASOF JOIN means m ON r.weather_condition = m.weather_condition AND r.fuel_efficiency::DOUBLE > m.fuel_avg
