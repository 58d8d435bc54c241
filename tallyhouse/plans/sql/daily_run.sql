WITH raw_snapshots AS (${checked_landing})
SELECT * FROM (${global_daily_kpis})
