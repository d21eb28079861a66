SELECT table_name, location_id, count(*) AS n_rows
FROM (
    SELECT 'readings' AS table_name, location_id FROM readings
    UNION ALL SELECT 'staged_readings', location_id FROM staged_readings
    UNION ALL SELECT 'turbines', location_id FROM turbines
    UNION ALL SELECT 'meter_readings', location_id FROM meter_readings
)
ANTI JOIN locations USING (location_id)
WHERE location_id IS NOT NULL
GROUP BY ALL
