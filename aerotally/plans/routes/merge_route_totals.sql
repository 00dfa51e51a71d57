SELECT date_trunc('month', dep_date)::DATE AS month, origin, dest,
       count(*) FILTER (NOT delivered) AS history_flights,
       count(*) FILTER (delivered) AS new_flights,
       sum(arr_delay) AS total_arr_delay,
       avg(arr_delay) AS mean_arr_delay
FROM (
    SELECT dep_date, origin, dest, arr_delay, false AS delivered FROM flights
    UNION ALL
    SELECT dep_date, origin, dest, arr_delay, true FROM (${line_records})
)
WHERE dep_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND isfinite(arr_delay)
GROUP BY ALL
