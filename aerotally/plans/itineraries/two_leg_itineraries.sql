WITH records AS (SELECT * FROM flights)
SELECT * FROM (${itineraries_of_records})
