-- Each answer once, with its header values and what they say about the delivery.
SELECT DISTINCT * EXCLUDE (headers),
       [h.value FOR h IN headers IF lower(h.name) = 'last-modified'][1] AS last_modified,
       [h.value FOR h IN headers IF lower(h.name) = 'last-snapshot-code'][1] AS last_snapshot_code,
       [h.value FOR h IN headers IF lower(h.name) = 'last-snapshot-time'][1] AS last_snapshot_time,
       [h.value FOR h IN headers IF lower(h.name) = 'format_version'][1] AS format_version,
       CASE WHEN status = 404 THEN 'unavailable'
            WHEN status >= 400 THEN 'failed'
            WHEN coalesce(last_modified, last_snapshot_code, last_snapshot_time) IS NULL THEN 'no_signals'
            ELSE 'available' END AS outcome
FROM delivery_responses
