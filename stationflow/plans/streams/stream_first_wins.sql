-- uses: first_admissible_rows
SELECT observed_at, location_id, COLUMNS('_10$'), received_at AS inserted_at
FROM first_admissible_rows
