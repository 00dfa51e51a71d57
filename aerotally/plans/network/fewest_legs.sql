WITH RECURSIVE routes AS (
    SELECT DISTINCT year(dep_date)::INT AS year, origin, dest
    FROM flights WHERE dep_date IS NOT NULL AND origin <> dest
), paths (year, origin, dest, legs) USING KEY (year, origin, dest) AS (
    SELECT *, 1 FROM routes
    UNION ALL
    SELECT DISTINCT paths.year, paths.origin, routes.dest, paths.legs + 1
    FROM paths
    JOIN routes ON routes.year = paths.year AND routes.origin = paths.dest
    ANTI JOIN recurring.paths AS known
        ON known.year = paths.year AND known.origin = paths.origin AND known.dest = routes.dest
    WHERE routes.dest <> paths.origin
)
SELECT * FROM paths
