-- uses: reading_cells
SELECT location_id, observed_at, measure_name, value AS measured_value,
    CASE WHEN NOT isfinite(value) THEN 'not_finite' WHEN is_low THEN 'too_low' ELSE 'too_high' END
        AS violation
FROM reading_cells
WHERE NOT is_plausible
