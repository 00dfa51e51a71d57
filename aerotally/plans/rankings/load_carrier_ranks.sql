SELECT run_id, line_no,
       regexp_extract(line, '([A-Z]{3}),', 1) AS airport,
       regexp_extract_all(substr(line, strpos(line, airport || ',') + 4), '[A-Z0-9]{2}')
           AS carrier_rank,
       'INSERT INTO carrier_rank_by_airport (airport, carrier_rank) VALUES (''' || airport
           || ''', [' || coalesce(array_to_string(['''' || c || '''' FOR c IN carrier_rank], ','), '')
           || ']);' AS statement
FROM carrier_rank_dumps
WHERE regexp_matches(line, '[A-Z]{3},')
