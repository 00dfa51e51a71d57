SELECT row_number() OVER (ORDER BY avg(arr_delay), carrier)::INT AS rank,
       carrier, count(*) AS flights, avg(arr_delay) AS mean_arr_delay
FROM (${complete_flights})
GROUP BY carrier
QUALIFY rank <= 10
