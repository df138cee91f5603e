-- uses: delivery_inventory, delivery_triage
SELECT * EXCLUDE (responses, status, outcome), '2026-09-01 12:00:00 UTC' AS checked_at
FROM delivery_inventory JOIN delivery_triage USING (missiontype, data_year, platform, delivery)
WHERE outcome = 'available'
