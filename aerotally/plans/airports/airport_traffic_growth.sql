WITH monthly AS (
    SELECT date_trunc('month', dep_date)::DATE AS month, airport, count(*) AS flights
    FROM (SELECT dep_date, unnest([origin, dest]) AS airport FROM flights)
    WHERE dep_date IS NOT NULL AND airport IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       this.flights / sum(this.flights) OVER (PARTITION BY this.month) AS share,
       earlier.flights AS flights_year_before,
       this.flights / earlier.flights AS growth,
       sum(this.flights) OVER (PARTITION BY this.airport ORDER BY this.month)::BIGINT
           AS flights_to_date
FROM monthly AS this
LEFT JOIN monthly AS earlier
    ON earlier.airport = this.airport AND earlier.month + INTERVAL 1 YEAR = this.month
