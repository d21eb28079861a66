-- uses: distances, plausible_hours
SELECT a.location_id AS location_a, b.location_id AS location_b, count(*) AS n_hours,
    avg(a.wind - b.wind) AS mean_difference,
    CASE WHEN least(max(a.wind) - min(a.wind), max(b.wind) - min(b.wind)) >= 0.000001
        THEN corr(a.wind, b.wind) END AS correlation
FROM distances
JOIN plausible_hours AS a ON a.location_id = distances.id
JOIN plausible_hours AS b ON b.location_id = distances.location_id AND b.hour_bucket = a.hour_bucket
WHERE kind = 'station' AND distance_km <= 50 AND a.location_id < b.location_id
    AND a.wind IS NOT NULL AND b.wind IS NOT NULL
GROUP BY location_a, location_b
HAVING n_hours >= 24
