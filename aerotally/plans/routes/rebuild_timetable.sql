WITH dates AS (
    SELECT DISTINCT {carrier: carrier, flight_num: flight_num, origin: origin, dest: dest,
                     dep_time: dep_time, arr_time: arr_time} AS entry, dep_date
    FROM flights
    WHERE COLUMNS('^(dep_date|carrier|flight_num|origin|dest)$') IS NOT NULL
      AND dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60
      AND arr_time BETWEEN 0 AND 2400 AND arr_time % 100 < 60
), gaps AS (
    SELECT *, dep_date - lag(dep_date) OVER (PARTITION BY entry ORDER BY dep_date) AS gap FROM dates
), numbered AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY entry ORDER BY dep_date) AS season
    FROM gaps
), seasons AS (
    SELECT entry, min(dep_date) AS first_date, max(dep_date) AS last_date, count(*)::INT AS days,
           list_sort(list(DISTINCT isodow(dep_date)::INT)) AS weekdays
    FROM numbered GROUP BY entry, season
)
SELECT entry.*, first_date, last_date, days, weekdays,
       len([n FOR n IN range(last_date - first_date + 1)
            IF list_contains(weekdays, isodow(first_date + n::INT))])::INT - days AS unreported_days
FROM seasons
