SELECT country_id, snapshot_date, population, cases, deaths, tests,
       ${ratio(deaths, cases, 4)} AS case_fatality_rate
FROM (${snapshots})
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY country_id)
