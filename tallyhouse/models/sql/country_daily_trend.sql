WITH placed AS MATERIALIZED (
    SELECT *, row_number() OVER (
        ORDER BY snapshot_date, cases, deaths, recovered, active, critical, tests
    ) AS place
    FROM (${staged_snapshots})
    WHERE snapshot_date IS NOT NULL
), changed AS (
    SELECT *,
           cases - lag(cases) OVER series AS new_cases,
           deaths - lag(deaths) OVER series AS new_deaths,
           tests - lag(tests) OVER series AS new_tests
    FROM placed
    WINDOW series AS (PARTITION BY country ORDER BY place)
)
SELECT snapshot_date, year(snapshot_date) AS year, month(snapshot_date) AS month,
       strftime(snapshot_date, '%Y-%m') AS year_month, country AS country_id,
       cases, deaths, new_cases, new_deaths, new_tests,
       ${ratio(sum(new_cases) OVER recent, count(new_cases) OVER recent, 2)} AS new_cases_7d_avg,
       ${ratio(sum(new_deaths) OVER recent, count(new_deaths) OVER recent, 2)}
           AS new_deaths_7d_avg
FROM changed
WINDOW recent AS (PARTITION BY country ORDER BY place ROWS 6 PRECEDING)
