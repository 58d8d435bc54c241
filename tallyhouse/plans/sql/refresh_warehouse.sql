WITH failed AS (
    SELECT split_part(check_name, '_', 1) AS subject FROM (${quality_report}) WHERE NOT passed
), sizes AS (
    SELECT 'fact' AS grain, count(*) AS row_count FROM raw_snapshots
    UNION ALL SELECT 'country', count(*) FROM (${country_dimension})
    UNION ALL SELECT 'date', count(*) FROM (${date_dimension})
), models AS (
    SELECT *, layer = 'mart' AND EXISTS (FROM failed) AS skipped
    FROM (VALUES
        ('staged_snapshots', 'staging', 'fact'),
        ('daily_fact', 'star', 'fact'),
        ('country_dimension', 'star', 'country'),
        ('date_dimension', 'star', 'date'),
        ('country_latest', 'mart', 'country'),
        ('country_daily_trend', 'mart', 'fact'),
        ('global_daily_kpis', 'mart', 'date'),
        ('global_daily_kpis_copy', 'mart', 'date')
    ) AS listed (model, layer, grain)
)
SELECT model, if(skipped, 'skipped', 'built') AS status,
       if(skipped, NULL, row_count) AS row_count,
       (SELECT count(*) FROM failed WHERE layer = 'star' AND subject = grain) AS failed_checks
FROM models JOIN sizes USING (grain)
