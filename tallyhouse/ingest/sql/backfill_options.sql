WITH offers AS (
    SELECT snapshot_date AS day, 'extract' AS source FROM (${extract_to_landing})
    UNION ALL
    SELECT landing_date, 'landing'
    FROM landing_lines ANTI JOIN (${landing_line_faults}) USING (landing_date)
    WHERE line_no != 1
    UNION ALL
    SELECT snapshot_date, 'load' FROM (${final_load_rows})
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (SELECT day FROM offers UNION SELECT snapshot_date FROM raw_snapshots)
)
SELECT calendar_date,
       max(row_count) FILTER (source = 'extract') AS extract_rows,
       max(row_count) FILTER (source = 'landing') AS landing_rows,
       max(row_count) FILTER (source = 'load') AS load_rows,
       first(source ORDER BY row_count DESC, source) AS best_source
FROM calendar
ANTI JOIN raw_snapshots ON snapshot_date = calendar_date
LEFT JOIN (SELECT day, source, count(*) AS row_count FROM offers GROUP BY ALL)
    ON day = calendar_date
GROUP BY calendar_date
