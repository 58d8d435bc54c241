WITH runs AS (
    SELECT country_id, population, min(snapshot_date) AS valid_from
    FROM (
        SELECT *, row_number() OVER (PARTITION BY country_id ORDER BY snapshot_date)
                - row_number() OVER (PARTITION BY country_id, population ORDER BY snapshot_date)
                  AS run
        FROM (${snapshots})
        WHERE population IS NOT NULL
    )
    GROUP BY country_id, population, run
)
SELECT country_id, row_number() OVER versions AS version_no, population, valid_from,
       lead(valid_from) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM runs
WINDOW versions AS (PARTITION BY country_id ORDER BY valid_from)
