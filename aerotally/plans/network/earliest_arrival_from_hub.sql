WITH RECURSIVE used AS (${timetable}), hub AS (
    SELECT origin FROM used GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), journeys AS (
    SELECT dep_date, dest AS airport, lands AS arrival_minute, 1 AS legs
    FROM used SEMI JOIN hub USING (origin)
    UNION
    SELECT dep_date, dest, lands, legs + 1
    FROM journeys JOIN used USING (dep_date)
    WHERE origin = airport AND leaves >= arrival_minute + 45
)
SELECT * FROM journeys
WHERE airport <> (SELECT origin FROM hub)
QUALIFY row_number() OVER (PARTITION BY dep_date, airport ORDER BY arrival_minute, legs) = 1
