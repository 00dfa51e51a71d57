WITH unmarked AS (${unmarked_records}), report_values (report, airport, item, value) AS (
    SELECT 'airport_traffic', '', item, count(*)::DOUBLE
    FROM (SELECT unnest([origin, dest]) AS item FROM (${message_records})) GROUP BY ALL
    UNION ALL
    SELECT 'carrier_rank', '', carrier, avg(arr_delay) FROM unmarked GROUP BY ALL
    UNION ALL
    SELECT 'carriers_by_airport', origin, carrier, avg(dep_delay) FROM unmarked GROUP BY ALL
    UNION ALL
    SELECT 'destinations_by_airport', origin, dest, avg(dep_delay) FROM unmarked GROUP BY ALL
    UNION ALL
    SELECT 'route_mean_delay', origin, dest, avg(arr_delay) FROM unmarked GROUP BY ALL
)
SELECT report, airport, item,
       row_number() OVER (PARTITION BY report, airport
                          ORDER BY if(report = 'airport_traffic', -value, value), item)::INT AS rank,
       value
FROM report_values
WHERE airport IS NOT NULL AND item IS NOT NULL AND value IS NOT NULL
QUALIFY rank <= 10 OR report = 'route_mean_delay'
