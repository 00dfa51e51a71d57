SELECT carrier, lag_days, count(*) AS messages,
       sum(count(*)) OVER (PARTITION BY carrier ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY carrier) AS share_by_then
FROM (
    SELECT carrier, (make_timestamp(epoch_us(msg_time))::DATE - dep_date)::INT AS lag_days
    FROM (${message_records})
    WHERE carrier IS NOT NULL AND dep_date IS NOT NULL
)
GROUP BY carrier, lag_days
