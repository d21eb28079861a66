-- uses: distances
SELECT id AS turbine_id,
    row_number() OVER (PARTITION BY id ORDER BY round(distance_km, 9), location_id)::INTEGER
        AS nearness,
    location_id, distance_km
FROM distances SEMI JOIN readings USING (location_id)
WHERE kind = 'turbine'
QUALIFY nearness <= 3
