WITH offered AS (${final_load_rows})
SELECT * FROM main.raw_snapshots ANTI JOIN offered USING (snapshot_date)
UNION ALL
SELECT * EXCLUDE load_id FROM offered
