SELECT row_number() OVER (ORDER BY avg(arr_delay), carrier)::INT AS rank,
       carrier, avg(arr_delay) AS mean_arr_delay
FROM (${unmarked_records})
WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY carrier
QUALIFY rank <= 10
