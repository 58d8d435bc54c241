SELECT grain, period, count(*) AS snapshots, count(DISTINCT country_id) AS countries,
       sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths, sum(new_tests) AS new_tests
FROM (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain,
           unnest([label, label[:7], label[:4], 'all']) AS period
    FROM (SELECT *, snapshot_date::VARCHAR AS label FROM (${snapshot_changes}))
)
GROUP BY grain, period
