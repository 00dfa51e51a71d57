SELECT file_name, line, len(cells) AS width, fields,
${typed_fields}
FROM (
    SELECT *,
           regexp_extract_all(',' || line, ',((?:"[^"]*"?)*[^,]*)', 1) AS cells,
           [replace(cells[place + 1], '"', '')
            FOR place IN [4, 5, 6, 10, 11, 17, 23, 25, 34, 36]] AS fields
    FROM ontime_raw
    WHERE ends_with(file_name, '.csv') AND line_no <> 1 AND trim(line, ' ') <> ''
)
