SELECT country_id, snapshot_date, d.population, cases, deaths, recovered, active, critical, tests,
       ${ratio(deaths, cases, 4)} AS case_fatality_rate,
       ${ratio(recovered, cases, 4)} AS recovery_rate,
       ${ratio(cases, tests, 4)} AS test_positivity_rate,
       ${ratio(cases, d.population, 4)} AS pct_population_infected,
       cases_per_one_million, deaths_per_one_million, tests_per_one_million,
       rank() OVER (ORDER BY cases DESC NULLS FIRST) AS rank_cases,
       rank() OVER (ORDER BY deaths_per_one_million DESC NULLS FIRST) AS rank_deaths_per_million
FROM (${staged_snapshots})
JOIN (${country_dimension}) d ON country = country_id AND snapshot_date = last_snapshot_date
