SELECT country AS country_id, snapshot_date, max(COLUMNS(* EXCLUDE (country, snapshot_date)))
FROM (${staged_snapshots})
WHERE country IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY country, snapshot_date
