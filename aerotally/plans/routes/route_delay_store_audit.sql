SELECT source, destination,
       kept.mean_arrival_delay AS stored_delay,
       fresh.mean_arrival_delay AS computed_delay,
       CASE WHEN kept.source IS NULL THEN 'missing'
            WHEN fresh.source IS NULL THEN 'orphaned'
            WHEN abs(stored_delay - computed_delay) <= 1 THEN 'close'
            ELSE 'drifted' END AS status
FROM stored_route_delays AS kept
FULL JOIN (${route_mean_delay}) AS fresh USING (source, destination)
