WITH fresh AS (
    SELECT origin AS source, dest AS destination,
           printf('%.4f', sum(arr_delay) / count(*))::DECIMAL(18, 4) AS mean
    FROM (${unmarked_records})
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
    GROUP BY origin, dest
)
SELECT source, destination, coalesce(mean, mean_arrival_delay) AS mean_arrival_delay
FROM fresh FULL JOIN stored_route_delays USING (source, destination)
