WITH RECURSIVE months AS (
    SELECT carrier, flight_num, origin, dest, date_trunc('month', dep_date)::DATE AS month,
           count(*) AS flights,
           count(*) FILTER (coalesce(arr_delay > 30 OR NOT isfinite(arr_delay), true)) AS bad_flights
    FROM flights
    WHERE carrier IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
      AND dest IS NOT NULL AND dep_date IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
), chronic_months AS (
    SELECT carrier, flight_num, origin, dest, month FROM months WHERE bad_flights * 2 > flights
), chains AS (
    SELECT *, 1 AS length FROM chronic_months
    UNION ALL
    SELECT later.*, length + 1
    FROM chains JOIN chronic_months AS later USING (carrier, flight_num, origin, dest)
    WHERE later.month = chains.month + INTERVAL 1 MONTH
)
SELECT months.*, bad_flights * 2 > flights AS chronic, coalesce(max(length), 0) AS streak
FROM months LEFT JOIN chains USING (carrier, flight_num, origin, dest, month)
GROUP BY ALL
