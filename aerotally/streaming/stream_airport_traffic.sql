SELECT row_number() OVER (ORDER BY count(*) DESC, airport)::INT AS rank,
       airport, count(*) AS flights, airport || ': ' || count(*) AS line
FROM (SELECT unnest([origin, dest]) AS airport FROM (${message_records}))
WHERE airport IS NOT NULL
GROUP BY airport
QUALIFY rank <= 10
