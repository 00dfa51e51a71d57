SELECT * EXCLUDE (msg_time, line, fields),
       CASE WHEN coalesce(line, '') = '' THEN 'empty'
            WHEN len(fields) <> 10 OR ${present_field_count} > ${readable_field_count}
                THEN 'malformed'
            WHEN ${present_field_count} < 10 THEN 'incomplete'
            ELSE 'complete' END AS status
FROM (${message_records})
