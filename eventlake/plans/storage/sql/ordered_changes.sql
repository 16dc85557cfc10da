-- Each object's distinct changes, as first delivered, numbered in sequencer order.
-- uses: complete_records
SELECT *, row_number() OVER (PARTITION BY bucket, object_key ORDER BY length(sequencer), sequencer) AS version_no
FROM (
    SELECT * FROM complete_records
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key, sequencer ORDER BY request_id, record_index) = 1
)
