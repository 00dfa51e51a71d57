WITH yearly AS (
    SELECT year(dep_date)::INT AS year, airport, count(*) AS traffic
    FROM (SELECT dep_date, unnest([origin, dest]) AS airport FROM flights)
    WHERE dep_date IS NOT NULL AND airport IS NOT NULL
    GROUP BY ALL
)
SELECT year, count(*) AS airports,
       regr_slope(ln(traffic), ln(place)) AS slope,
       regr_intercept(ln(traffic), ln(place)) AS intercept,
       corr(ln(traffic), ln(place)) ** 2 AS r_squared,
       sum(traffic) FILTER (place <= 10) / sum(traffic) AS top_ten_share
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY traffic DESC) AS place FROM yearly)
GROUP BY year
HAVING count(DISTINCT traffic) > 1
