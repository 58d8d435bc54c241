SELECT country_id, strftime(snapshot_date, '%Y-%m') AS year_month, count(*) AS snapshots,
       last(cases ORDER BY place) AS closing_cases, last(deaths ORDER BY place) AS closing_deaths,
       sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths, sum(new_tests) AS new_tests,
       max(active) AS peak_active,
       ${ratio(sum(new_cases), sum(new_tests), 4)} AS test_positivity_rate
FROM (${snapshot_changes})
GROUP BY country_id, year_month
