SELECT snapshot_date, day_place AS place, country_id, new_cases,
       ${ratio(new_cases, day_total, 4)} AS share
FROM (
    SELECT *, sum(new_cases) OVER (PARTITION BY snapshot_date) AS day_total,
           row_number() OVER (PARTITION BY snapshot_date ORDER BY new_cases DESC, country_id)
               AS day_place
    FROM (${snapshot_changes})
    WHERE new_cases > 0
)
WHERE day_place <= 10
