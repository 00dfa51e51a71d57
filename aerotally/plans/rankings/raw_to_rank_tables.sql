WITH records AS (${raw_records}), fresh AS (${lists_of_records})
SELECT ranking, airport, coalesce(fresh.codes, earlier.codes) AS codes
FROM fresh FULL JOIN (${stored_rank_tables}) AS earlier USING (ranking, airport)
