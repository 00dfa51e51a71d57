WITH thresholds AS (
    SELECT origin, dest, list_sort(list(arr_delay))[(count(*) * 95 + 99) // 100] AS threshold
    FROM flights WHERE isfinite(arr_delay) GROUP BY ALL
)
SELECT msg_partition, msg_offset, carrier, origin, dest, arr_delay, threshold
FROM (${message_records}) JOIN thresholds USING (origin, dest)
WHERE arr_delay >= 15 AND arr_delay > threshold
