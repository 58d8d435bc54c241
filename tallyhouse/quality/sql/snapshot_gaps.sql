WITH snapshots AS (${snapshots}), gaps AS (
    SELECT country_id, snapshot_date + 1 AS first_missing,
           lead(snapshot_date) OVER (PARTITION BY country_id ORDER BY snapshot_date) - 1
               AS last_missing
    FROM snapshots
)
SELECT *, last_missing - first_missing + 1 AS missing_days,
       (SELECT count(*) FROM (SELECT DISTINCT snapshot_date FROM snapshots)
        WHERE snapshot_date BETWEEN first_missing AND last_missing) AS days_others_reported
FROM gaps
WHERE first_missing <= last_missing
