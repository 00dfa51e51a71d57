WITH listings AS (
    SELECT airport, run_id, arg_max(carrier_rank, line_no) AS carrier_rank
    FROM (${load_carrier_ranks})
    GROUP BY airport, run_id
), flagged AS (
    SELECT *, carrier_rank IS DISTINCT FROM
              lag(carrier_rank) OVER (PARTITION BY airport ORDER BY run_id) AS changed
    FROM listings
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY airport ORDER BY run_id) AS version FROM flagged
)
SELECT airport, min(run_id) AS from_run,
       lead(min(run_id)) OVER (PARTITION BY airport ORDER BY version) AS to_run,
       carrier_rank, count(*) AS runs
FROM numbered
GROUP BY airport, version, carrier_rank
