WITH used AS (
    SELECT * FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND isfinite(arr_delay)
)
SELECT origin, dest,
       row_number() OVER (PARTITION BY origin, dest ORDER BY mean_arr_delay, carrier)::INT AS rank,
       carrier, flights, mean_arr_delay, route_mean_arr_delay
FROM (
    SELECT origin, dest, carrier, count(*) AS flights, avg(arr_delay) AS mean_arr_delay
    FROM used GROUP BY ALL
)
JOIN (
    SELECT origin, dest, avg(arr_delay) AS route_mean_arr_delay FROM used GROUP BY ALL
) USING (origin, dest)
QUALIFY rank <= 10
