-- uses: telemetry_readings
WITH RECURSIVE tiles AS (
    SELECT floor(lat * 64)::INT AS tile_lat, floor(lon * 64)::INT AS tile_lon, count(*) AS alarms
    FROM telemetry_readings WHERE lat IS NOT NULL AND sent_pressure < 2 GROUP BY ALL
), reached (tile_lat, tile_lon, origin) AS (
    SELECT tile_lat, tile_lon, [tile_lat, tile_lon] FROM tiles
    UNION
    SELECT t.tile_lat, t.tile_lon, r.origin
    FROM reached r JOIN tiles t
        ON t.tile_lat BETWEEN r.tile_lat - 1 AND r.tile_lat + 1 AND t.tile_lon BETWEEN r.tile_lon - 1 AND r.tile_lon + 1
    WHERE r.origin < [t.tile_lat, t.tile_lon]
), zones AS (
    SELECT tile_lat, tile_lon, min(origin) AS origin FROM reached GROUP BY ALL
)
SELECT tile_lat, tile_lon, alarms, origin[1] AS zone_lat, origin[2] AS zone_lon,
    count(*) OVER (PARTITION BY origin) AS zone_tiles, sum(alarms) OVER (PARTITION BY origin)::BIGINT AS zone_alarms
FROM tiles JOIN zones USING (tile_lat, tile_lon)
