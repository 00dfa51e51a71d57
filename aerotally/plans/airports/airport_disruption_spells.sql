WITH daily AS (
    SELECT origin AS airport, dep_date, count(*) AS flights,
           count(*) FILTER (coalesce(dep_delay >= 15 OR NOT isfinite(dep_delay), true)) AS disrupted,
           max(dep_delay) FILTER (isfinite(dep_delay)) AS max_dep_delay
    FROM flights
    WHERE origin IS NOT NULL AND dep_date IS NOT NULL
    GROUP BY ALL
), bad_days AS (
    SELECT *, lag(dep_date) OVER (PARTITION BY airport ORDER BY dep_date)
                  IS DISTINCT FROM dep_date - 1 AS opens
    FROM daily WHERE disrupted * 2 > flights
)
SELECT airport, min(dep_date) AS first_day, max(dep_date) AS last_day, count(*)::INT AS days,
       sum(flights)::BIGINT AS flights, sum(disrupted)::BIGINT AS disrupted,
       max(max_dep_delay) AS max_dep_delay
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY airport ORDER BY dep_date) AS spell FROM bad_days)
GROUP BY airport, spell
