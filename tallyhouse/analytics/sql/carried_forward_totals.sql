SELECT calendar_date, count(*) AS countries_known,
       count(*) FILTER (last_seen < calendar_date) AS countries_carried,
       sum(cases) AS total_cases, sum(deaths) AS total_deaths, sum(tests) AS total_tests
FROM (
    SELECT calendar_date, max(snapshot_date) AS last_seen,
           arg_max(COLUMNS('^(cases|deaths|tests)$'), snapshot_date)
    FROM (${calendar}) JOIN (${snapshots}) ON snapshot_date <= calendar_date
    GROUP BY calendar_date, country_id
)
GROUP BY calendar_date
