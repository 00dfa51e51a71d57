SELECT carrier,
       count(*) FILTER (NOT live) AS history_flights,
       count(*) FILTER (live) AS stream_flights,
       avg(arr_delay) AS mean_arr_delay,
       row_number() OVER (ORDER BY avg(arr_delay), carrier)::INT AS rank
FROM (
    SELECT carrier, arr_delay, false AS live FROM (${complete_flights})
    UNION ALL
    SELECT carrier, arr_delay, true FROM (${unmarked_records})
)
WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY carrier
