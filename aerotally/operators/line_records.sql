SELECT file_name, line, fields,
${typed_fields}
FROM (SELECT *, string_split(line, ',') AS fields FROM flight_lines)
