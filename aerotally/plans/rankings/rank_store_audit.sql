WITH records AS (SELECT * FROM flights), fresh AS (${lists_of_records})
SELECT ranking, airport, kept.codes AS stored_codes, fresh.codes AS computed_codes,
       CASE WHEN kept.airport IS NULL THEN 'missing'
            WHEN fresh.airport IS NULL THEN 'orphaned'
            WHEN kept.codes = fresh.codes THEN 'current'
            WHEN list_sort(kept.codes) = list_sort(fresh.codes) THEN 'reordered'
            ELSE 'drifted' END AS status
FROM (${stored_rank_tables}) AS kept FULL JOIN fresh USING (ranking, airport)
