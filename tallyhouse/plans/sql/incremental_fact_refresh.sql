WITH raw_snapshots AS (${replace_snapshot_days})
SELECT snapshot_date AS date_id, country_id, cases, deaths, recovered, tests,
       new_cases, new_deaths, new_recovered, new_tests
FROM (${snapshot_changes})
