WITH weeks AS (
    SELECT country_id, date_trunc('week', snapshot_date)::DATE AS week_start,
           isoyear(snapshot_date) AS iso_year, week(snapshot_date) AS iso_week,
           sum(new_cases) AS new_cases
    FROM (${snapshot_changes})
    GROUP BY ALL
)
SELECT w.*, p.new_cases AS previous_new_cases,
       if(p.new_cases > 0, ${ratio(w.new_cases - p.new_cases, p.new_cases, 4)}, NULL) AS growth
FROM weeks w LEFT JOIN weeks p ON p.country_id = w.country_id AND p.week_start = w.week_start - 7
