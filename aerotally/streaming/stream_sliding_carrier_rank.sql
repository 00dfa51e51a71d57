SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY avg(arr_delay), carrier)::INT AS rank,
       carrier, count(*) AS flights, avg(arr_delay) AS mean_arr_delay
FROM (
    SELECT carrier, arr_delay,
           (make_timestamp(epoch_us(msg_time))::DATE - unnest(range(7))::INT)::TIMESTAMP
               AS window_start
    FROM (${unmarked_records})
    WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL
)
GROUP BY window_start, carrier
QUALIFY rank <= 10
