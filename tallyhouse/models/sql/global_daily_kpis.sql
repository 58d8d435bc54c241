SELECT date_id AS snapshot_date,
       count(DISTINCT country_id) AS countries_reporting,
       sum(COLUMNS('^(cases|deaths|recovered|active|tests)$')) AS "total_\1",
       sum(COLUMNS('^new_(cases|deaths)$')) AS "new_\1",
       ${ratio(sum(deaths), sum(cases), 4)} AS case_fatality_rate,
       ${ratio(sum(cases), sum(tests), 4)} AS test_positivity_rate
FROM (${daily_fact})
GROUP BY date_id
