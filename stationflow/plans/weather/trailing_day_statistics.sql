-- uses: plausible_readings
SELECT location_id, observed_at,
    count(wind) OVER last_day AS n_wind, avg(wind) OVER last_day AS mean_wind,
    max(gust) OVER last_day AS max_gust,
    pressure - max(pressure) OVER three_hours_ago AS pressure_change
FROM plausible_readings
WINDOW last_day AS (
        PARTITION BY location_id ORDER BY epoch_us(observed_at) RANGE 86399999999 PRECEDING
    ),
    three_hours_ago AS (
        PARTITION BY location_id ORDER BY epoch_us(observed_at)
        RANGE BETWEEN 10800000000 PRECEDING AND 10800000000 PRECEDING
    )
