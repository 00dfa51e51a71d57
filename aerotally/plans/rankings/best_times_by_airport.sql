SELECT airport,
       row_number() OVER (
           PARTITION BY airport ORDER BY mean_dep_delay, weekday, dep_hour)::INT AS rank,
       weekday, dep_hour, flights, mean_dep_delay
FROM (
    SELECT origin AS airport, isodow(dep_date)::INT AS weekday,
           least(dep_time // 100, 23) AS dep_hour,
           count(*) AS flights, avg(dep_delay) AS mean_dep_delay
    FROM flights
    WHERE origin IS NOT NULL AND dep_date IS NOT NULL AND isfinite(dep_delay)
      AND dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60
    GROUP BY ALL
)
QUALIFY rank <= 10
