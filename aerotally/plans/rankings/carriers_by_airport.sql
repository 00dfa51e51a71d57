SELECT origin AS airport,
       list(carrier ORDER BY mean, carrier)[1:10] AS carrier_rank,
       '(' || airport || ',{(' || array_to_string(carrier_rank, '),(') || ')})' AS rank_text
FROM (
    SELECT origin, carrier, avg(dep_delay) AS mean
    FROM (${line_records})
    WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay IS NOT NULL
    GROUP BY ALL
)
GROUP BY origin
