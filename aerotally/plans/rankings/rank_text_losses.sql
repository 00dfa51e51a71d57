WITH records AS (SELECT * FROM flights), fresh AS (${lists_of_records}), printed AS (
    SELECT ranking, '(' || airport || ',{(' || array_to_string(codes, '),(') || ')})' AS line
    FROM fresh
), loaded AS (
    SELECT ranking, regexp_extract(line, '([A-Z]{3}),', 1) AS airport,
           regexp_extract_all(substr(line, strpos(line, airport || ',') + 4),
                              if(ranking = 'carrier', '[A-Z0-9]{2}', '[A-Z0-9]{3}')) AS codes
    FROM printed
    WHERE regexp_matches(line, '[A-Z]{3},')
)
SELECT *, 'lost' AS fate FROM (SELECT * FROM fresh EXCEPT ALL SELECT * FROM loaded)
UNION ALL
SELECT *, 'invented' FROM (SELECT * FROM loaded EXCEPT ALL SELECT * FROM fresh)
