WITH records AS (SELECT * FROM flights), legs AS (${legs_of_records})
SELECT a.dest AS via, (b.dep_date - a.dep_date)::INT AS stay_days, count(*) AS itineraries,
       count(DISTINCT a.dep_date) AS start_dates, avg(a.arr_delay + b.arr_delay) AS mean_total_delay
FROM legs AS a JOIN legs AS b ON b.origin = a.dest AND b.dep_date - a.dep_date BETWEEN 1 AND 7
WHERE a.morning AND NOT b.morning
GROUP BY ALL
