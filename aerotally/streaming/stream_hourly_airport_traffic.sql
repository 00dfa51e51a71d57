SELECT date_trunc('hour', make_timestamp(epoch_us(msg_time))) AS hour_start, airport,
       count(*) FILTER (departing) AS departures, count(*) FILTER (NOT departing) AS arrivals
FROM (
    SELECT msg_time, unnest([origin, dest]) AS airport, unnest([true, false]) AS departing
    FROM (${message_records})
)
WHERE airport IS NOT NULL
GROUP BY ALL
