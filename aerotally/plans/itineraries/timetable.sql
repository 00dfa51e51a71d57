-- Flights with valid clock times, and those times in minutes from the start of dep_date.
SELECT *, dep_time // 100 * 60 + dep_time % 100 AS leaves,
       arr_time // 100 * 60 + arr_time % 100 + if(arr_time < dep_time, 1440, 0) AS lands
FROM flights
WHERE dep_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
  AND dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60
  AND arr_time BETWEEN 0 AND 2400 AND arr_time % 100 < 60
