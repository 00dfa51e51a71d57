WITH used AS (
    SELECT unnest(['carrier', 'destination']) AS ranking, origin, unnest([carrier, dest]) AS code,
           date_trunc('month', dep_date)::DATE AS month, dep_delay
    FROM flights WHERE dep_date IS NOT NULL AND origin IS NOT NULL AND isfinite(dep_delay)
), monthly AS (
    SELECT ranking, origin, code, month, count(*) AS n, sum(dep_delay) AS total
    FROM used WHERE code IS NOT NULL GROUP BY ALL
), airports AS (
    SELECT ranking, origin, month, sum(n) AS all_n, sum(total) AS all_total FROM monthly GROUP BY ALL
), lists AS (
    SELECT m.ranking, m.month, origin, code,
           row_number() OVER (PARTITION BY m.ranking, m.month, origin
                              ORDER BY sum(total) / sum(n), code)::INT AS rank
    FROM (SELECT DISTINCT ranking, month FROM monthly) m
    JOIN monthly earlier ON earlier.ranking = m.ranking AND earlier.month < m.month
    GROUP BY m.ranking, m.month, origin, code
    QUALIFY rank <= 10
)
SELECT ranking, month, rank, count(*) AS airports, coalesce(sum(n), 0)::BIGINT AS flights,
       sum(total) / sum(n) AS mean_dep_delay, count(*) FILTER (n < all_n) AS compared,
       count(*) FILTER (n < all_n AND total / n < (all_total - total) / nullif(all_n - n, 0)) AS wins
FROM lists
LEFT JOIN monthly USING (ranking, origin, code, month)
LEFT JOIN airports USING (ranking, origin, month)
GROUP BY ALL
