WITH high AS (
    SELECT *, avg(new_cases) OVER recent AS average
    FROM (${snapshot_changes})
    WINDOW recent AS (PARTITION BY country_id ORDER BY place ROWS 6 PRECEDING)
    QUALIFY population > 0
        AND 10000 * sum(new_cases) OVER recent >= population * count(new_cases) OVER recent
)
SELECT country_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       count(*) AS snapshots, sum(new_cases) AS new_cases,
       first(snapshot_date ORDER BY average DESC, snapshot_date) AS peak_date
FROM (SELECT *, place - row_number() OVER (PARTITION BY country_id ORDER BY place) AS run FROM high)
GROUP BY country_id, run
HAVING snapshots >= 7
