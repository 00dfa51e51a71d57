WITH slots AS (${slot_delays})
SELECT *, count(*) OVER (PARTITION BY origin, dest) AS stopovers
FROM (
    SELECT a.origin, b.dest, a.dest AS via, count(*) AS days,
           avg(a.arr_delay + b.arr_delay) AS mean_total_delay
    FROM slots AS a JOIN slots AS b ON b.origin = a.dest AND b.dep_date = a.dep_date + 2
    WHERE a.morning AND NOT b.morning
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY mean_total_delay, via) = 1
