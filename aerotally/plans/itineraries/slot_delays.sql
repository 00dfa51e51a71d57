SELECT dep_date, origin, dest, dep_time < 1200 AS morning, min(arr_delay) AS arr_delay
FROM flights
WHERE year(dep_date) = 2008 AND origin IS NOT NULL AND dest IS NOT NULL
  AND dep_time <> 1200 AND isfinite(arr_delay)
GROUP BY ALL
