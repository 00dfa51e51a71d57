SELECT origin, carrier, mean_measure, mean_complete,
       CASE WHEN mean_measure IS NOT NULL THEN row_number() OVER (
           PARTITION BY origin ORDER BY mean_measure NULLS LAST, carrier) END::INT AS rank_measure,
       CASE WHEN mean_complete IS NOT NULL THEN row_number() OVER (
           PARTITION BY origin ORDER BY mean_complete NULLS LAST, carrier) END::INT AS rank_complete,
       row_number() OVER (
           PARTITION BY origin ORDER BY mean_measure NULLS FIRST, carrier)::INT AS rank_keep
FROM (
    SELECT origin, carrier, avg(dep_delay) FILTER (isfinite(dep_delay)) AS mean_measure
    FROM flights
    WHERE origin IS NOT NULL AND carrier IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT origin, carrier, avg(dep_delay) AS mean_complete FROM (${complete_flights}) GROUP BY ALL
) USING (origin, carrier)
