SELECT 'carrier' AS ranking, airport, carrier_rank AS codes FROM stored_carrier_ranks
UNION ALL
SELECT 'destination', airport, destination_rank FROM stored_destination_ranks
