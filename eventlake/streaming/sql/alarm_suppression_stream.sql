-- uses: car_readings
WITH RECURSIVE raised AS (
    SELECT message_id, car_id, enqueued_at, enqueued_time, tire_pressure,
        row_number() OVER (PARTITION BY car_id ORDER BY reading_no) AS alarm_no
    FROM car_readings WHERE tire_pressure < 2
), linked AS (
    SELECT *, min(alarm_no) OVER (
        PARTITION BY car_id ORDER BY enqueued_time RANGE BETWEEN 300 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS next_no
    FROM raised
), sent AS (
    SELECT *, 0::BIGINT AS held_before FROM linked WHERE alarm_no = 1
    UNION ALL
    SELECT l.*, l.alarm_no - s.alarm_no - 1 FROM sent s JOIN linked l ON l.car_id = s.car_id AND l.alarm_no = s.next_no
)
SELECT message_id, car_id, enqueued_at, tire_pressure, held_before FROM sent
