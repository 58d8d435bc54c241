WITH start AS (${keyed_country_dimension}), offers AS (
    SELECT country, round(max(population))::BIGINT, load_date, turn
    FROM load_rows JOIN (${judged_loads}) USING (load_id)
    WHERE status = 'accepted' AND country IS NOT NULL
    GROUP BY ALL
), merged AS (
    SELECT DISTINCT ON (country_id) country_id, population, last_snapshot_date
    FROM (SELECT *, 0 AS turn FROM start UNION ALL FROM offers)
    ORDER BY last_snapshot_date DESC, turn DESC
)
SELECT m.*,
       CASE WHEN s.country_id IS NULL THEN 'inserted'
            WHEN s.last_snapshot_date = m.last_snapshot_date
             AND s.population IS NOT DISTINCT FROM m.population THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM merged m LEFT JOIN start s ON s.country_id = m.country_id
