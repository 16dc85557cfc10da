-- uses: driver_enrichment, fleet_alarm_job
WITH former AS (
    SELECT driver_id FROM driver_assignments WHERE driver_id IS NOT NULL
    EXCEPT (
        SELECT driver_id FROM driver_assignments
        QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY assigned_at DESC, assignment_id DESC) = 1
    )
),
stored AS (
    SELECT 'message' AS kind, driver_id
    FROM (SELECT DISTINCT message_id FROM fleet_messages) LEFT JOIN driver_enrichment USING (message_id)
    UNION ALL SELECT 'alarm', driver_id FROM fleet_alarm_job
    UNION ALL SELECT 'assignment', CASE WHEN driver_id NOT IN (FROM former) THEN driver_id END FROM driver_assignments
    UNION ALL SELECT 'listed', driver_id FROM driver_assignments
    UNION ALL SELECT 'listed', NULL
),
marked AS (SELECT *, coalesce(driver_id IN (FROM former), false) AS erased FROM stored)
SELECT
    driver_id,
    erased,
    count(*) FILTER (kind = 'message' AND erased) AS messages_removed,
    count(*) FILTER (kind = 'alarm' AND erased) AS alarms_removed,
    count(*) FILTER (kind = 'message' AND NOT erased) AS messages_left,
    count(*) FILTER (kind = 'alarm' AND NOT erased) AS alarms_left,
    count(*) FILTER (kind = 'assignment') AS assignments_left
FROM marked GROUP BY ALL
