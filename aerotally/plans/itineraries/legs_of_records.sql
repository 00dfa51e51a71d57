-- The best legs of 2008 among the flights of the relation `records`.
SELECT dep_date, origin, dest, dep_time < 1200 AS morning, carrier, flight_num, arr_delay
FROM records
WHERE year(dep_date) = 2008 AND origin IS NOT NULL AND dest IS NOT NULL
  AND dep_time <> 1200 AND isfinite(arr_delay)
QUALIFY arr_delay = min(arr_delay) OVER (PARTITION BY dep_date, origin, dest, dep_time < 1200)
