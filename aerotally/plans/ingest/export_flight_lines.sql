SELECT array_to_string([coalesce(field, 'false') FOR field IN [
           day_of_week::TEXT, dep_date::TEXT, carrier, flight_num::TEXT, origin, dest,
           if(dep_time < 0, dep_time::TEXT, printf('%04d', dep_time)),
           CASE WHEN NOT isfinite(dep_delay) THEN NULL
                WHEN dep_delay = round(dep_delay, 2) THEN dep_delay::DECIMAL(38, 2)::TEXT
                ELSE dep_delay::TEXT END,
           if(arr_time < 0, arr_time::TEXT, printf('%04d', arr_time)),
           CASE WHEN NOT isfinite(arr_delay) THEN NULL
                WHEN arr_delay = round(arr_delay, 2) THEN arr_delay::DECIMAL(38, 2)::TEXT
                ELSE arr_delay::TEXT END
       ]], ',') AS line
FROM flights
