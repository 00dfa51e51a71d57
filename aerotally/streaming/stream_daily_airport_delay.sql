SELECT origin AS airport, dep_date,
       count(*) FILTER (age <= 7) AS flights,
       avg(dep_delay) FILTER (age <= 7) AS mean_dep_delay,
       count(*) FILTER (age > 7) AS overdue
FROM (SELECT *, make_timestamp(epoch_us(msg_time))::DATE - dep_date AS age FROM (${message_records}))
WHERE dep_date IS NOT NULL AND origin IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY ALL
