SELECT origin AS source, dest AS destination, count(*) AS flights, sum(arr_delay) AS total_arr_delay,
       printf('%.4f', sum(arr_delay) / count(*))::DECIMAL(18, 4) AS mean_arrival_delay
FROM (${complete_flights})
GROUP BY origin, dest
