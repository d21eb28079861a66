-- uses: reading_cells
SELECT measure_name, list(value) AS finite_values
FROM reading_cells
WHERE isfinite(value)
GROUP BY ALL
