WITH used AS (
    SELECT *, coalesce(isfinite(dep_delay), false) AS flown,
           (dep_date - DATE '1970-01-01') * 1440 + dep_time // 100 * 60 + dep_time % 100 AS minute
    FROM flights
    WHERE dep_date IS NOT NULL AND carrier IS NOT NULL AND flight_num IS NOT NULL
      AND origin IS NOT NULL AND dest IS NOT NULL
      AND dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60
), replacements AS (
    SELECT * FROM used WHERE flown
    QUALIFY row_number() OVER (PARTITION BY origin, dest, minute ORDER BY carrier, flight_num) = 1
)
SELECT a.dep_date, a.carrier, a.flight_num, a.origin, a.dest, a.dep_time,
       b.carrier AS next_carrier, b.flight_num AS next_flight_num,
       b.minute - a.minute AS wait_minutes
FROM (SELECT * FROM used WHERE NOT flown) AS a
ASOF LEFT JOIN replacements AS b ON a.origin = b.origin AND a.dest = b.dest AND a.minute < b.minute
