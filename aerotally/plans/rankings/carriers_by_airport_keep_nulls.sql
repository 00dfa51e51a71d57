SELECT origin AS airport, list(carrier ORDER BY mean NULLS FIRST, carrier)[1:10] AS carrier_rank
FROM (
    SELECT origin, carrier, avg(dep_delay) AS mean
    FROM (${line_records})
    WHERE origin IS NOT NULL AND carrier IS NOT NULL
    GROUP BY ALL
)
GROUP BY origin
