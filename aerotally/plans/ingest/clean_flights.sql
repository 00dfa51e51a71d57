SELECT f[1] AS day_of_week, f[2] AS dep_date, f[3] AS carrier, f[4] AS flight_num, f[5] AS origin,
       f[6] AS dest, f[7] AS dep_time, f[8] AS dep_delay, f[9] AS arr_time, f[10] AS arr_delay
FROM (
    SELECT [coalesce(nullif(field, ''), 'false') FOR field IN fields] AS f FROM (${raw_records})
)
