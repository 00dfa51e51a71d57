-- The ten typed columns of a flight record whose text fields are in the list `fields`.
CASE WHEN regexp_full_match(fields[1], ' *[0-9]{1,9} *') THEN trim(fields[1])::INT END AS day_of_week,
CASE WHEN regexp_full_match(fields[2], ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(fields[2]) >= '0001'
     THEN TRY_CAST(trim(fields[2]) AS DATE) END AS dep_date,
nullif(nullif(fields[3], ''), 'false') AS carrier,
CASE WHEN regexp_full_match(fields[4], ' *[0-9]{1,9} *') THEN trim(fields[4])::INT END AS flight_num,
nullif(nullif(fields[5], ''), 'false') AS origin,
nullif(nullif(fields[6], ''), 'false') AS dest,
CASE WHEN regexp_full_match(fields[7], ' *[0-9]{1,9} *') THEN trim(fields[7])::INT END AS dep_time,
CASE WHEN regexp_full_match(fields[8], ' *[+-]?[0-9]{1,9}([.][0-9]+)? *')
     THEN trim(fields[8])::DOUBLE END AS dep_delay,
CASE WHEN regexp_full_match(fields[9], ' *[0-9]{1,9} *') THEN trim(fields[9])::INT END AS arr_time,
CASE WHEN regexp_full_match(fields[10], ' *[+-]?[0-9]{1,9}([.][0-9]+)? *')
     THEN trim(fields[10])::DOUBLE END AS arr_delay
