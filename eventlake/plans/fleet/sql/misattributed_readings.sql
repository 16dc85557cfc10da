-- uses: telemetry_readings, driver_enrichment
WITH live AS (
    SELECT r.message_id, r.car_id, r.enqueued_at, r.tire_pressure < 2 AS alarmed,
        a.driver_id AS assumed_driver_id, d.driver_id
    FROM telemetry_readings r
    JOIN driver_enrichment d USING (message_id)
    LEFT JOIN driver_assignments a ON a.car_id = r.car_id
        AND epoch_us(a.assigned_at) <= epoch_us(r.enqueued_at) AND epoch_us(a.recorded_at) <= epoch_us(r.enqueued_at)
    QUALIFY row_number() OVER (PARTITION BY r.message_id ORDER BY a.assigned_at DESC, a.assignment_id DESC) = 1
)
SELECT * FROM live WHERE assumed_driver_id IS DISTINCT FROM driver_id
