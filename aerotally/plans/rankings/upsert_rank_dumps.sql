WITH latest AS (
    SELECT *
    FROM (
        SELECT 'carrier' AS ranking, airport, carrier_rank AS codes, run_id, line_no
        FROM (${load_carrier_ranks})
        UNION ALL
        SELECT 'destination', airport, destination_rank, run_id, line_no
        FROM (${load_destination_ranks})
    )
    QUALIFY row_number() OVER (PARTITION BY ranking, airport ORDER BY run_id DESC, line_no DESC) = 1
)
SELECT ranking, airport, coalesce(latest.codes, earlier.codes) AS codes, run_id
FROM latest FULL JOIN (${stored_rank_tables}) AS earlier USING (ranking, airport)
