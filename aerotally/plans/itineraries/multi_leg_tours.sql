WITH RECURSIVE slots AS (${slot_delays}), tours AS (
    SELECT dep_date, origin, 1 AS legs, dest, arr_delay AS total FROM slots WHERE morning
    UNION ALL
    SELECT tours.dep_date, tours.origin, legs + 1, slots.dest, min(total + arr_delay)
    FROM tours JOIN slots
        ON slots.origin = tours.dest AND slots.dep_date = tours.dep_date + 2 * legs
       AND slots.morning = (legs IN (2, 4))
    WHERE legs < 6
    GROUP BY ALL
)
SELECT dep_date, origin, legs, total AS total_arr_delay, dest AS final_dest
FROM tours
WHERE legs > 1
QUALIFY row_number() OVER (PARTITION BY dep_date, origin, legs ORDER BY total, dest) = 1
