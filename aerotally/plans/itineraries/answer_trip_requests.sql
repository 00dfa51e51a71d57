WITH legs AS (
    SELECT * REPLACE (if(isfinite(dep_delay), dep_delay, NULL) AS dep_delay)
    FROM flights
    WHERE year(dep_date) = 2008 AND dep_time <> 1200 AND isfinite(arr_delay)
    QUALIFY arr_delay = min(arr_delay) OVER (PARTITION BY dep_date, origin, dest, dep_time < 1200)
), answers AS (
    SELECT r.request_id,
           a.carrier AS leg1_carrier, a.flight_num AS leg1_flight_num, a.dep_time AS leg1_dep_time,
           a.dep_delay AS leg1_dep_delay, a.arr_time AS leg1_arr_time, a.arr_delay AS leg1_arr_delay,
           b.carrier AS leg2_carrier, b.flight_num AS leg2_flight_num, b.dep_time AS leg2_dep_time,
           b.dep_delay AS leg2_dep_delay, b.arr_time AS leg2_arr_time, b.arr_delay AS leg2_arr_delay,
           a.arr_delay + b.arr_delay AS total_arr_delay
    FROM trip_requests r
    JOIN legs a ON a.dep_time < 1200
               AND a.dep_date = r.start_date AND a.origin = r.origin AND a.dest = r.via
    JOIN legs b ON b.dep_time > 1200
               AND b.dep_date = r.start_date + 2 AND b.origin = r.via AND b.dest = r.dest
)
SELECT request_id, start_date, origin, via, dest, total_arr_delay IS NOT NULL AS found,
       answers.* EXCLUDE (request_id)
FROM trip_requests LEFT JOIN answers USING (request_id)
