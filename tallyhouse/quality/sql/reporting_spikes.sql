SELECT country_id, snapshot_date, new_cases,
       median(new_cases) FILTER (new_cases > 0) OVER earlier AS usual_change
FROM (${snapshot_changes})
WINDOW earlier AS (PARTITION BY country_id ORDER BY place ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) FILTER (new_cases > 0) OVER earlier >= 5 AND new_cases > 5 * usual_change
