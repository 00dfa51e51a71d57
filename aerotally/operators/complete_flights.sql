SELECT * FROM flights
WHERE COLUMNS(*) IS NOT NULL AND isfinite(dep_delay) AND isfinite(arr_delay)
