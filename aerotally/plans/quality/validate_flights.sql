WITH verdicts AS (
    SELECT ${readable_field_count} < 10 AS missing_field,
           day_of_week <> isodow(dep_date) AS wrong_weekday,
           NOT regexp_full_match(origin, '[A-Z]{3}') OR NOT regexp_full_match(dest, '[A-Z]{3}')
               AS bad_airport,
           NOT regexp_full_match(carrier, '[A-Z0-9]{2}') AS bad_carrier,
           origin = dest AS same_airport,
           dep_time NOT BETWEEN 0 AND 2400 OR dep_time % 100 > 59
               OR arr_time NOT BETWEEN 0 AND 2400 OR arr_time % 100 > 59 AS bad_clock,
           NOT isfinite(dep_delay) OR NOT isfinite(arr_delay) AS bad_delay,
           missing_field OR wrong_weekday OR bad_airport OR bad_carrier OR same_airport
               OR bad_clock OR bad_delay AS "any"
    FROM flights
)
SELECT rule, violations, (SELECT count(*) FROM flights) AS checked
FROM (
    UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM verdicts)
    ON COLUMNS(*) INTO NAME rule VALUE violations
)
