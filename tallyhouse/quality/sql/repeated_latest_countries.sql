SELECT country_id, snapshot_date, count(*) AS row_count
FROM (${country_latest})
GROUP BY ALL
HAVING row_count > 1
