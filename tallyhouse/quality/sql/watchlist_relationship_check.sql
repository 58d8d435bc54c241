SELECT country, 'unlisted' AS problem, count(*) AS row_count,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM raw_snapshots ANTI JOIN watchlist USING (country)
WHERE country IS NOT NULL
GROUP BY country
UNION ALL
SELECT country, 'never_stored', 0, NULL, NULL
FROM watchlist ANTI JOIN raw_snapshots USING (country)
