SELECT dep_date, carrier, flight_num, origin, dest, dep_delay, arr_delay,
       make_timestamp(epoch_us(msg_time)) AS msg_time, count(*) OVER flight AS messages
FROM (${message_records})
WHERE dep_date IS NOT NULL AND carrier IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
WINDOW flight AS (PARTITION BY dep_date, carrier, flight_num, origin)
QUALIFY row_number() OVER (flight ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
