SELECT *,
       row_number() OVER series AS place,
       cases - lag(cases) OVER series AS new_cases,
       deaths - lag(deaths) OVER series AS new_deaths,
       recovered - lag(recovered) OVER series AS new_recovered,
       tests - lag(tests) OVER series AS new_tests
FROM (${snapshots})
WINDOW series AS (PARTITION BY country_id ORDER BY snapshot_date)
