WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY mean_arr_delay, carrier)::INT AS rank
    FROM (
        SELECT date_trunc('month', dep_date)::DATE AS month, carrier, count(*) AS flights,
               avg(arr_delay) AS mean_arr_delay, avg((arr_delay < 15)::INT) AS on_time_share
        FROM flights
        WHERE dep_date IS NOT NULL AND carrier IS NOT NULL AND isfinite(arr_delay)
        GROUP BY ALL
    )
)
SELECT this.*, earlier.rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.carrier = this.carrier AND earlier.month + INTERVAL 1 MONTH = this.month
