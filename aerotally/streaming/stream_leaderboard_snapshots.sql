WITH used AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(msg_time)))::DATE AS sent, carrier, arr_delay
    FROM (${unmarked_records})
    WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY avg(arr_delay), carrier)::INT AS rank,
       carrier, count(*) AS flights, avg(arr_delay) AS mean_arr_delay
FROM (SELECT DISTINCT sent AS month FROM used) JOIN used ON sent <= month
GROUP BY month, carrier
QUALIFY rank <= 10
