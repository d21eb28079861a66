-- uses: distances
WITH RECURSIVE links AS (
    SELECT id, location_id FROM distances WHERE kind = 'station' AND distance_km <= 0.1
    UNION
    SELECT a.location_id, b.location_id
    FROM locations AS a JOIN locations AS b USING (station_code)
    WHERE station_code <> ''
),
reached (origin, id) AS (
    SELECT location_id, location_id FROM locations
    UNION
    SELECT origin, location_id FROM reached JOIN links USING (id)
)
SELECT origin AS location_id, min(id) AS site_id, count(*) AS n_members FROM reached GROUP BY ALL
