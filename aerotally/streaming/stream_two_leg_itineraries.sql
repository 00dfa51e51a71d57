WITH records AS (${message_records})
SELECT * FROM (${itineraries_of_records})
