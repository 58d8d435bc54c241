SELECT country_id, snapshot_date, new_cases,
       list_reduce(past, lambda level, change: 0.75 * level + 0.25 * change) AS smoothed
FROM (
    SELECT *, list(new_cases::DOUBLE ORDER BY place) FILTER (new_cases IS NOT NULL)
                  OVER (PARTITION BY country_id ORDER BY place) AS past
    FROM (${snapshot_changes})
)
