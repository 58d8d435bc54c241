SELECT *,
       (SELECT count(*) FROM load_rows r WHERE r.load_id = l.load_id) AS rows_offered,
       CASE WHEN NOT EXISTS (FROM load_rows r WHERE r.load_id = l.load_id) THEN 'empty'
            WHEN EXISTS (
                FROM load_rows r
                WHERE r.load_id = l.load_id AND snapshot_date IS DISTINCT FROM load_date
            ) THEN 'wrong_day'
            ELSE 'accepted' END AS status,
       row_number() OVER (ORDER BY loaded_at, load_id) AS turn
FROM load_runs l
