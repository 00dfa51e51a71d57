-- The two-leg itineraries of 2008 among the flights of the relation `records`.
WITH legs AS (${legs_of_records})
SELECT a.dep_date, a.origin, a.dest AS via, b.dest,
       a.carrier AS leg1_carrier, a.flight_num AS leg1_flight_num,
       b.carrier AS leg2_carrier, b.flight_num AS leg2_flight_num
FROM legs AS a JOIN legs AS b ON b.origin = a.dest AND b.dep_date = a.dep_date + 2
WHERE a.morning AND NOT b.morning
