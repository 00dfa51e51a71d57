SELECT carrier, sum(copies)::BIGINT AS messages, count(*) AS reports, avg(arr_delay) AS mean_arr_delay
FROM (
    SELECT line, carrier, arr_delay, count(*) AS copies
    FROM (${message_records})
    WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL
    GROUP BY ALL
)
GROUP BY carrier
