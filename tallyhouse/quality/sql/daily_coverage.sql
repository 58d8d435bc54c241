WITH snapshots AS (${snapshots}), extents AS (
    SELECT country_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
    FROM snapshots
    GROUP BY country_id
)
SELECT calendar_date,
       count(s.country_id) AS reporting,
       count(e.country_id) FILTER (s.country_id IS NULL) AS missing,
       count(*) FILTER (calendar_date = first_date) AS first_reports,
       count(*) FILTER (calendar_date = last_date) AS last_reports
FROM (${calendar})
LEFT JOIN extents e ON calendar_date BETWEEN first_date AND last_date
LEFT JOIN snapshots s ON s.country_id = e.country_id AND s.snapshot_date = calendar_date
GROUP BY calendar_date
