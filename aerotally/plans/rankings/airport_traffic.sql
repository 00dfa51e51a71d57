SELECT airport,
       count(*) FILTER (departing) AS departures,
       count(*) FILTER (NOT departing) AS arrivals,
       count(*) AS flights,
       row_number() OVER (ORDER BY count(*) DESC, airport)::INT AS rank
FROM (SELECT unnest([origin, dest]) AS airport, unnest([true, false]) AS departing FROM flights)
WHERE airport IS NOT NULL
GROUP BY airport
