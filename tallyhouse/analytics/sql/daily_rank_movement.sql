SELECT *, lag(rank_cases) OVER (PARTITION BY country_id ORDER BY snapshot_date) AS previous_rank,
       previous_rank - rank_cases AS places_gained
FROM (
    SELECT snapshot_date, country_id, cases,
           rank() OVER (PARTITION BY snapshot_date ORDER BY cases DESC NULLS FIRST) AS rank_cases
    FROM (${snapshots})
)
