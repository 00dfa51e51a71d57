WITH used AS (
    SELECT *, (dep_date - DATE '1970-01-01') * 1440 AS midnight
    FROM (${timetable})
    WHERE carrier IS NOT NULL AND isfinite(dep_delay) AND isfinite(arr_delay)
), departures AS (
    SELECT origin, carrier, midnight + leaves AS minute, max(dep_delay) AS delay
    FROM used GROUP BY ALL
), connected AS (
    SELECT used.dest AS airport, used.carrier, minute - midnight - lands AS layover,
           layover + delay - arr_delay AS real_layover
    FROM used ASOF JOIN departures
        ON departures.origin = used.dest AND departures.carrier = used.carrier
       AND midnight + lands + 45 <= minute
)
SELECT airport, carrier, count(*) AS connections, count(*) FILTER (real_layover < 30) AS missed,
       avg(layover) AS mean_layover
FROM connected
WHERE layover <= 240
GROUP BY ALL
