-- uses: first_admissible_rows
FROM readings
UNION ALL
SELECT observed_at, location_id, COLUMNS('_10$'), TIMESTAMPTZ '2025-02-22 00:00:00Z'
FROM first_admissible_rows ANTI JOIN readings USING (observed_at, location_id)
