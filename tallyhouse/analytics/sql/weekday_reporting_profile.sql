SELECT country_id, isodow(snapshot_date) AS day_of_week, count(*) AS changes,
       count(*) FILTER (new_cases = 0) AS zero_changes, sum(new_cases) AS new_cases,
       ${ratio(sum(new_cases), count(*), 2)} AS mean_new_cases
FROM (${snapshot_changes})
WHERE new_cases IS NOT NULL
GROUP BY country_id, day_of_week
