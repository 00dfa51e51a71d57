WITH daily AS (
    SELECT dep_date, origin, dest, carrier, avg(arr_delay) AS mean
    FROM flights WHERE isfinite(arr_delay) GROUP BY ALL
)
SELECT a.carrier AS carrier_a, b.carrier AS carrier_b,
       count(DISTINCT (origin, dest)) AS routes,
       count(*) AS meetings,
       count(*) FILTER (a.mean < b.mean) AS wins_a,
       count(*) FILTER (a.mean > b.mean) AS wins_b,
       count(*) FILTER (a.mean = b.mean) AS draws
FROM daily AS a JOIN daily AS b USING (dep_date, origin, dest)
WHERE a.carrier < b.carrier
GROUP BY ALL
