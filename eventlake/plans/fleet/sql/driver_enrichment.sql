-- uses: telemetry_readings
WITH entries AS (
    SELECT car_id, assignment_id, driver_id, make_timestamp(epoch_us(assigned_at)) AS since
    FROM driver_assignments
    QUALIFY row_number() OVER (PARTITION BY car_id, assigned_at ORDER BY assignment_id DESC) = 1
)
SELECT r.message_id, r.car_id, r.enqueued_at, e.assignment_id, e.driver_id
FROM telemetry_readings r ASOF LEFT JOIN entries e ON r.car_id = e.car_id AND r.enqueued_at >= e.since
