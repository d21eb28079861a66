-- uses: strictly_loaded, strict_stations
SELECT response_id, coalesce(fault, 'loaded') AS outcome, n_times AS n_collected,
    coalesce(n_added, 0) AS n_inserted, first_response_id IS NOT NULL AS new_station
FROM judged_responses
LEFT JOIN (SELECT response_id, count(*) AS n_added FROM strictly_loaded GROUP BY ALL)
    USING (response_id)
LEFT JOIN strict_stations ON first_response_id = response_id
