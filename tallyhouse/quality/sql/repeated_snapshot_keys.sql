SELECT snapshot_date, country, count(*) AS row_count, count(DISTINCT stored) AS versions
FROM raw_snapshots AS stored
GROUP BY snapshot_date, country
HAVING row_count > 1
