SELECT * EXCLUDE (line, fields),
       len(fields) <> 10 OR ${present_field_count} > ${readable_field_count} AS malformed
FROM (${line_records})
WHERE trim(line, ' ') <> ''
