-- uses: distances, plausible_hours
SELECT own.location_id, own.hour_bucket, own.temperature, count(*) AS n_neighbours,
    median(other.temperature) AS neighbour_median,
    own.temperature - median(other.temperature) AS deviation
FROM distances
JOIN plausible_hours AS own ON own.location_id = distances.id
JOIN plausible_hours AS other
    ON other.location_id = distances.location_id AND other.hour_bucket = own.hour_bucket
WHERE kind = 'station' AND distance_km <= 50 AND own.location_id <> other.location_id
    AND own.temperature IS NOT NULL AND other.temperature IS NOT NULL
GROUP BY own.location_id, own.hour_bucket, own.temperature
HAVING n_neighbours >= 2
