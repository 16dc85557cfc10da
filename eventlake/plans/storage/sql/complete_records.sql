-- The creations and removals that name their object and have a valid time and sequencer.
-- uses: object_records_all
SELECT * REPLACE (coalesce(nullif(ltrim(sequencer, '0'), ''), '0') AS sequencer),
    starts_with(event_name, 'ObjectCreated:') AS is_creation
FROM object_records_all r
WHERE bucket <> '' AND object_key <> '' AND event_time IS NOT NULL AND regexp_full_match(r.sequencer, '[0-9A-F]+')
    AND regexp_matches(event_name, '^Object(Created|Removed):')
