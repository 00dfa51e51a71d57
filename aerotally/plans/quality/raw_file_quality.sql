SELECT file_name,
       count(line) AS data_lines,
       count(line) FILTER (width < 37) AS short_lines,
       count(line) FILTER (${present_field_count} < 10) AS incomplete_lines,
       count(line) FILTER (${present_field_count} > ${readable_field_count}) AS unreadable_lines,
       count(line) - count(DISTINCT line) AS repeated_lines,
       min(dep_date) AS first_date,
       max(dep_date) AS last_date
FROM (SELECT DISTINCT file_name FROM ontime_raw WHERE ends_with(file_name, '.csv'))
LEFT JOIN (${raw_records}) USING (file_name)
GROUP BY file_name
