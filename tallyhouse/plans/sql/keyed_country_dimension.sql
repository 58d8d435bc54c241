SELECT DISTINCT ON (country_id) country_id, population, snapshot_date AS last_snapshot_date
FROM (${snapshots})
ORDER BY snapshot_date DESC
