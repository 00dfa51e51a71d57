SELECT dep_date, carrier, flight_num, origin,
       count(*) AS copies,
       count(DISTINCT (day_of_week, dest, dep_time, dep_delay, arr_time, arr_delay)) AS versions,
       min(arr_delay) FILTER (isfinite(arr_delay)) AS min_arr_delay,
       max(arr_delay) FILTER (isfinite(arr_delay)) AS max_arr_delay
FROM flights
WHERE dep_date IS NOT NULL AND carrier IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
