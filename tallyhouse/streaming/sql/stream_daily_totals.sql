SELECT snapshot_date, count(*) AS countries_reporting,
       sum(cases) AS total_cases, sum(deaths) AS total_deaths, sum(tests) AS total_tests,
       ${ratio(total_deaths, total_cases, 4)} AS case_fatality_rate,
       ${ratio(total_cases, total_tests, 4)} AS test_positivity_rate
FROM (${snapshots})
GROUP BY snapshot_date
