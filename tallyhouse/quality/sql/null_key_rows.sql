SELECT 'snapshot_date' AS failed_column, * FROM raw_snapshots WHERE snapshot_date IS NULL
UNION ALL
SELECT 'country', * FROM raw_snapshots WHERE country IS NULL
