WITH entries AS (
    SELECT car_id, make_timestamp(epoch_us(assigned_at)) AS valid_from, driver_id
    FROM driver_assignments
    QUALIFY row_number() OVER (PARTITION BY car_id, assigned_at ORDER BY assignment_id DESC) = 1
), changes AS (
    SELECT * FROM entries
    WINDOW car AS (PARTITION BY car_id ORDER BY valid_from)
    QUALIFY row_number() OVER car = 1 OR driver_id IS DISTINCT FROM lag(driver_id) OVER car
)
SELECT car_id, valid_from, lead(valid_from) OVER (PARTITION BY car_id ORDER BY valid_from) AS valid_to, driver_id,
    valid_to IS NULL AS is_current
FROM changes
