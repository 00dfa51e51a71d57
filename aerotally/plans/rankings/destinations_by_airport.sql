SELECT origin AS airport,
       list(dest ORDER BY mean, dest)[1:10] AS destination_rank,
       '(' || airport || ',{(' || array_to_string(destination_rank, '),(') || ')})' AS rank_text
FROM (
    SELECT origin, dest, avg(dep_delay) AS mean
    FROM (${line_records})
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay IS NOT NULL
    GROUP BY ALL
)
GROUP BY origin
