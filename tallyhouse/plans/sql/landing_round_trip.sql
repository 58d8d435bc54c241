SELECT * REPLACE (nullif(country, '') AS country)
FROM raw_snapshots
WHERE snapshot_date IS NOT NULL
