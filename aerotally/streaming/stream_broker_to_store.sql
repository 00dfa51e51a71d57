WITH reports AS (${stream_all_reports})
SELECT replace(report, 's_by_airport', '_rank_by_airport') AS serving_table,
       airport, list(item ORDER BY rank) AS codes,
       NULL AS destination, NULL AS mean_arrival_delay
FROM reports
WHERE report IN ('carriers_by_airport', 'destinations_by_airport')
GROUP BY report, airport
UNION ALL
SELECT 'source_destination_mean_delay', airport, NULL, item, printf('%.4f', value)::DECIMAL(18, 4)
FROM reports
WHERE report = 'route_mean_delay'
