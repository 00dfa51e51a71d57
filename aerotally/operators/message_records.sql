SELECT msg_partition, msg_offset, msg_time, line, fields,
${typed_fields}
FROM (SELECT *, decode(msg_value) AS line, string_split(line, ',') AS fields FROM flight_messages)
