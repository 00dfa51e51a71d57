SELECT coalesce(nullif(concat_ws(',', if(m IS NULL, NULL, 'month'), if(c IS NULL, NULL, 'carrier'),
                                 if(o IS NULL, NULL, 'origin')), ''), 'total') AS level,
       coalesce(m, 'all') AS month, coalesce(c, 'all') AS carrier, coalesce(o, 'all') AS origin,
       count(*) AS flights, count(delay) AS arrived, count(*) FILTER (delay >= 15) AS late,
       avg(delay) AS mean_arr_delay, median(delay) AS median_arr_delay
FROM (
    SELECT strftime(dep_date, '%Y-%m') AS m, carrier AS c, origin AS o,
           if(isfinite(arr_delay), arr_delay, NULL) AS delay
    FROM flights
    WHERE dep_date IS NOT NULL AND carrier IS NOT NULL AND origin IS NOT NULL
)
GROUP BY CUBE (m, c, o)
HAVING count(*) > 0
