SELECT dep_date, origin, dest, if(dep_time < 1200, 'morning', 'afternoon') AS daypart,
       carrier, flight_num, dep_time, arr_delay, count(*) OVER slot AS candidates
FROM flights
WHERE dep_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
  AND dep_time <> 1200 AND isfinite(arr_delay)
WINDOW slot AS (PARTITION BY dep_date, origin, dest, dep_time < 1200)
QUALIFY arr_delay = min(arr_delay) OVER slot
