-- uses: enriched_readings
SELECT message_id, make_timestamp(enqueued_time * 1000000) AS enqueued_at,
    lag(message_id) OVER sendings AS repeats_message_id,
    enqueued_time - lag(enqueued_time) OVER sendings AS seconds_later,
    floor(enqueued_time / 10) = floor(lag(enqueued_time) OVER sendings / 10) AS in_same_window,
    fuel_efficiency IS NOT NULL AS counts_in_mean
FROM enriched_messages JOIN (SELECT message_id, fuel_efficiency FROM enriched_readings) USING (message_id)
WHERE octet_length(body) > 0
WINDOW sendings AS (PARTITION BY body ORDER BY enqueued_time, message_id)
QUALIFY seconds_later <= 60
