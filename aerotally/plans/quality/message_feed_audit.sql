SELECT msg_partition,
       count(*) AS messages,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       count(*) FILTER (msg_offset - previous > 1) AS gaps,
       count(*) FILTER (msg_value IS NULL) AS null_values,
       count(*) FILTER (msg_time < latest) AS out_of_order,
       greatest(max(epoch_us(latest) - epoch_us(msg_time)), 0) // 1000000 AS max_lag_seconds
FROM (
    SELECT *, lag(msg_offset) OVER so_far AS previous, max(msg_time) OVER so_far AS latest
    FROM flight_messages
    WINDOW so_far AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
GROUP BY msg_partition
