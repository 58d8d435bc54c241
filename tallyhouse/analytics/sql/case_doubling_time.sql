WITH known AS (FROM (${snapshots}) WHERE cases > 0)
SELECT s.country_id, s.snapshot_date, s.cases, max(e.snapshot_date) AS half_date,
       s.snapshot_date - half_date AS doubling_days
FROM known s
LEFT JOIN known e ON e.country_id = s.country_id AND e.snapshot_date < s.snapshot_date
                 AND 2::HUGEINT * e.cases <= s.cases
GROUP BY s.country_id, s.snapshot_date, s.cases
