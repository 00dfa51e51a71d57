WITH RECURSIVE links AS (
    SELECT *, flown / sum(flown) OVER (PARTITION BY month, origin) AS share
    FROM (
        SELECT date_trunc('month', dep_date)::DATE AS month, origin, dest, count(*) AS flown
        FROM flights WHERE dep_date IS NOT NULL AND origin <> dest GROUP BY ALL
    )
), airports AS (
    SELECT *, count(*) OVER (PARTITION BY month) AS n
    FROM (SELECT month, origin AS airport FROM links UNION SELECT month, dest FROM links)
), passes AS (
    SELECT month, origin AS airport, dest, share FROM links
    UNION ALL
    SELECT month, airport, airport, 0 FROM airports
    UNION ALL
    SELECT month, dead_end.airport, other.airport, 1 / other.n
    FROM airports AS dead_end JOIN airports AS other USING (month)
    WHERE (month, dead_end.airport) NOT IN (SELECT (month, origin) FROM links)
), scores AS (
    SELECT 0 AS step, month, airport, n, 1 / n AS score FROM airports
    UNION ALL
    SELECT step + 1, month, dest, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN passes USING (month, airport)
    WHERE step < 20
    GROUP BY step, month, dest, n
)
SELECT month, airport, score FROM scores WHERE step = 20
