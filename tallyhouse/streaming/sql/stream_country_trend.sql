SELECT snapshot_date, country_id, cases, deaths, new_cases, new_deaths,
       ${ratio(sum(new_cases) OVER recent, count(new_cases) OVER recent, 2)} AS new_cases_7d_avg
FROM (${snapshot_changes})
WINDOW recent AS (PARTITION BY country_id ORDER BY place ROWS 6 PRECEDING)
