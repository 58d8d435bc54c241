WITH days AS (
    SELECT snapshot_date, max(attempt) FILTER (taken) AS attempt
    FROM (${extract_attempt_report})
    GROUP BY snapshot_date
), stored AS (
    SELECT snapshot_date, count(*) AS row_count, sum(round(cases)::BIGINT) AS cases
    FROM raw_snapshots
    GROUP BY snapshot_date
), landed AS (
    SELECT snapshot_date, count(*) AS row_count, sum(round(cases)::BIGINT) AS cases
    FROM (${extract_to_landing})
    GROUP BY snapshot_date
)
SELECT snapshot_date, if(attempt IS NULL, 'failed', 'loaded') AS status, attempt,
       coalesce(stored.row_count, 0) AS rows_before,
       coalesce(landed.row_count, 0) AS rows_extracted,
       coalesce(landed.row_count, stored.row_count, 0) AS rows_stored,
       if(attempt IS NULL, stored.cases, landed.cases) AS stored_cases
FROM days LEFT JOIN stored USING (snapshot_date) LEFT JOIN landed USING (snapshot_date)
