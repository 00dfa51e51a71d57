WITH outbound AS (
    SELECT origin AS airport, count(*) AS departures, count(DISTINCT dest) AS destinations,
           count(DISTINCT carrier) AS carriers,
           avg(dep_delay) FILTER (isfinite(dep_delay)) AS mean_dep_delay
    FROM flights WHERE origin IS NOT NULL GROUP BY ALL
), inbound AS (
    SELECT dest AS airport, count(*) AS arrivals,
           avg(arr_delay) FILTER (isfinite(arr_delay)) AS mean_arr_delay
    FROM flights WHERE dest IS NOT NULL GROUP BY ALL
), best_carriers AS (
    SELECT origin AS airport, carrier AS best_carrier
    FROM flights WHERE carrier IS NOT NULL AND isfinite(dep_delay) GROUP BY origin, carrier
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY avg(dep_delay), carrier) = 1
), best_destinations AS (
    SELECT origin AS airport, dest AS best_destination
    FROM flights WHERE dest IS NOT NULL AND isfinite(dep_delay) GROUP BY origin, dest
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY avg(dep_delay), dest) = 1
)
SELECT airport, coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(destinations, 0) AS destinations, coalesce(carriers, 0) AS carriers,
       mean_dep_delay, mean_arr_delay, best_carrier, best_destination
FROM outbound
FULL JOIN inbound USING (airport)
LEFT JOIN best_carriers USING (airport)
LEFT JOIN best_destinations USING (airport)
