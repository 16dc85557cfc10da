-- The well-formed messages, once each.
-- uses: telemetry_deliveries
SELECT DISTINCT * FROM telemetry_deliveries WHERE error IS NULL
