WITH rebuilt AS (
    WITH records AS (SELECT * FROM flights UNION ALL BY NAME SELECT * FROM (${line_records}))
    SELECT * FROM (${itineraries_of_records})
), copies AS (
    SELECT * EXCLUDE (late), count(*) FILTER (NOT late) AS was, count(*) FILTER (late) AS now
    FROM (SELECT *, false AS late FROM (${two_leg_itineraries}) UNION ALL SELECT *, true FROM rebuilt)
    GROUP BY ALL
)
SELECT dep_date, sum(was)::BIGINT AS rows_before, sum(now)::BIGINT AS rows_after,
       sum(greatest(now - was, 0))::BIGINT AS added, sum(greatest(was - now, 0))::BIGINT AS removed
FROM copies
GROUP BY dep_date
