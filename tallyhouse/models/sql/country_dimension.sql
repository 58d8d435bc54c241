SELECT country AS country_id, population, snapshot_date AS last_snapshot_date
FROM (${staged_snapshots})
QUALIFY row_number() OVER (
    PARTITION BY country ORDER BY snapshot_date DESC NULLS FIRST, population DESC NULLS LAST
) = 1
