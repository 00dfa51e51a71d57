SELECT DISTINCT ON (origin, dest, dep_date) origin, dest, dep_date,
       count(*) OVER (PARTITION BY origin, dest, dep_date) AS flights,
       count(*) OVER recent AS flights_28d,
       avg(arr_delay) OVER recent AS mean_28d,
       avg(arr_delay) OVER (PARTITION BY origin, dest ORDER BY dep_date) AS mean_to_date
FROM flights
WHERE dep_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND isfinite(arr_delay)
WINDOW recent AS (PARTITION BY origin, dest ORDER BY dep_date RANGE INTERVAL 27 DAY PRECEDING)
