WITH RECURSIVE links AS (
    SELECT DISTINCT carrier, date_trunc('month', dep_date)::DATE AS month,
           unnest([origin, dest]) AS airport, unnest([dest, origin]) AS neighbour
    FROM flights
    WHERE dep_date IS NOT NULL AND carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
), reached AS (
    SELECT carrier, month, airport, airport AS start FROM links
    UNION
    SELECT carrier, month, neighbour, start FROM reached JOIN links USING (carrier, month, airport)
)
SELECT carrier, month, airport, min(start) AS component, count(*) AS component_size
FROM reached
GROUP BY ALL
