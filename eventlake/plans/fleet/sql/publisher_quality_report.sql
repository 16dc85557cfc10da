-- uses: telemetry_deliveries
SELECT publisher, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (error IS NOT NULL) AS rejected,
    count(DISTINCT message_id) FILTER (landed_at > enqueued_at + INTERVAL 60 SECOND) AS late,
    count(DISTINCT message_id) FILTER (car_id = '') AS no_id,
    count(DISTINCT message_id) FILTER (error IS NULL AND sent_pressure IS NULL) AS no_pressure,
    count(DISTINCT message_id) FILTER (error IS NULL AND lat IS NULL) AS no_position,
    count(DISTINCT message_id) FILTER (sent_pressure < 0 OR sent_pressure >= 5 OR sent_fuel < 0 OR sent_fuel >= 100)
        AS out_of_range,
    rejected / messages AS reject_share
FROM telemetry_deliveries
GROUP BY publisher
