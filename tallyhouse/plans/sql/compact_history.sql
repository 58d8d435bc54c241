SELECT snapshot_date, sum(row_count) AS rows_before, sum(versions) AS rows_after,
       count(*) FILTER (versions > 1) AS conflicting_countries
FROM (
    SELECT snapshot_date, count(*) AS row_count, count(DISTINCT stored) AS versions
    FROM raw_snapshots AS stored
    GROUP BY snapshot_date, country
)
GROUP BY snapshot_date
