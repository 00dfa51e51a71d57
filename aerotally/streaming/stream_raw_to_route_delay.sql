SELECT origin AS source, dest AS destination, count(*) AS flights,
       printf('%.4f', sum(arr_delay) / count(*))::DECIMAL(18, 4) AS mean_arrival_delay
FROM (${raw_records})
WHERE ${present_field_count} = 10 AND NOT contains(array_to_string(fields, ','), 'false')
  AND arr_delay IS NOT NULL
GROUP BY origin, dest
