SELECT country_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*) AS snapshots, cases, deaths, recovered, active, critical, tests, population
FROM (
    SELECT *, place - row_number() OVER (
        PARTITION BY country_id, cases, deaths, recovered, active, critical, tests, population
        ORDER BY place
    ) AS run
    FROM (${snapshot_changes})
)
GROUP BY country_id, cases, deaths, recovered, active, critical, tests, population, run
