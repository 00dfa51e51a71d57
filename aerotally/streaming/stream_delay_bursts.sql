WITH late AS (
    SELECT origin AS airport, make_timestamp(epoch_us(msg_time)) AS sent, dep_delay
    FROM (${message_records})
    WHERE origin IS NOT NULL AND dep_delay >= 15
), flagged AS (
    SELECT *, sent - lag(sent) OVER (PARTITION BY airport ORDER BY sent) > INTERVAL 1 HOUR AS opens
    FROM late
)
SELECT airport, min(sent) AS first_time, max(sent) AS last_time, count(*) AS flights,
       max(dep_delay) AS max_dep_delay
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY airport ORDER BY sent) AS burst FROM flagged
)
GROUP BY airport, burst
