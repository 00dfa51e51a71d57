WITH records AS (${raw_records})
SELECT * FROM (${itineraries_of_records})
