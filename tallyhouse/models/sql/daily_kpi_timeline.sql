SELECT row_number() OVER (ORDER BY snapshot_date NULLS LAST) AS row_position, *
FROM (${global_daily_kpis})
