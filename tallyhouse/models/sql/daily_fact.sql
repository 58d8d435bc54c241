SELECT snapshot_date AS date_id, country AS country_id,
       cases, deaths, recovered, active, critical, tests,
       cases - lag(cases) OVER series AS new_cases,
       deaths - lag(deaths) OVER series AS new_deaths,
       recovered - lag(recovered) OVER series AS new_recovered,
       tests - lag(tests) OVER series AS new_tests,
       COLUMNS('_per_one_million$')
FROM (${staged_snapshots})
WINDOW series AS (
    PARTITION BY country
    ORDER BY snapshot_date, cases, deaths, recovered, active, critical, tests,
             cases_per_one_million, deaths_per_one_million, tests_per_one_million,
             active_per_one_million, recovered_per_one_million
)
