-- Both per-airport lists over the flights of the relation `records`.
SELECT ranking, airport, list(code ORDER BY mean, code)[1:10] AS codes
FROM (
    SELECT ranking, origin AS airport, code, avg(dep_delay) AS mean
    FROM (
        SELECT origin, dep_delay,
               unnest(['carrier', 'destination']) AS ranking, unnest([carrier, dest]) AS code
        FROM records
    )
    WHERE origin IS NOT NULL AND code IS NOT NULL AND isfinite(dep_delay)
    GROUP BY ALL
)
GROUP BY ranking, airport
