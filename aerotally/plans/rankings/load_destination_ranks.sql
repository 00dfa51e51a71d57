SELECT run_id, line_no,
       regexp_extract(line, '([A-Z]{3}),', 1) AS airport,
       regexp_extract_all(substr(line, strpos(line, airport || ',') + 4), '[A-Z0-9]{3}')
           AS destination_rank,
       'INSERT INTO destination_rank_by_airport (airport, destination_rank) VALUES (''' || airport
           || ''', [' || coalesce(array_to_string(['''' || c || '''' FOR c IN destination_rank], ','), '')
           || ']);' AS statement
FROM destination_rank_dumps
WHERE regexp_matches(line, '[A-Z]{3},')
