WITH raw_snapshots AS (
    SELECT DISTINCT ON (snapshot_date, country) *
    FROM main.raw_snapshots
    WHERE snapshot_date IS NOT NULL AND country IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
SELECT * FROM (${country_latest})
