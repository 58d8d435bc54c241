WITH attempts AS (
    SELECT *, NOT bool_or(passed) OVER (PARTITION BY snapshot_date) AS day_lost
    FROM (${extract_attempt_report})
)
SELECT requested_country, count(*) AS faults,
       count(*) FILTER (bad + unasked = 1) AS attempts_failed_alone,
       count(DISTINCT snapshot_date) FILTER (day_lost) AS days_lost,
       max(snapshot_date) AS last_fault_date,
       last(fault ORDER BY snapshot_date, attempt) AS last_fault
FROM (${payload_faults}) JOIN attempts USING (snapshot_date, attempt)
WHERE requested_country IN (SELECT country FROM watchlist)
GROUP BY requested_country
