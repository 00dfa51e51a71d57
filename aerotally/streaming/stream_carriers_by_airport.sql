WITH fresh AS (
    SELECT origin AS airport, list(carrier ORDER BY mean, carrier)[1:10] AS codes
    FROM (
        SELECT origin, carrier, avg(dep_delay) AS mean
        FROM (${unmarked_records})
        WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY origin
)
SELECT airport, coalesce(codes, carrier_rank) AS carrier_rank
FROM fresh FULL JOIN stored_carrier_ranks USING (airport)
