WITH fresh AS (
    SELECT origin AS airport, list(dest ORDER BY mean, dest)[1:10] AS codes
    FROM (
        SELECT origin, dest, avg(dep_delay) AS mean
        FROM (${unmarked_records})
        WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY origin
)
SELECT airport, coalesce(codes, destination_rank) AS destination_rank
FROM fresh FULL JOIN stored_destination_ranks USING (airport)
