SELECT file_id, landing_date, count(*) FILTER (line_no != 1) AS data_lines,
       count(fault) AS invalid_lines,
       CASE WHEN data_lines = 0 THEN 'empty' WHEN invalid_lines > 0 THEN 'rejected'
            ELSE 'loaded' END AS status,
       if(status = 'loaded', data_lines, 0) AS rows_loaded
FROM landing_lines LEFT JOIN (${landing_line_faults}) USING (file_id, landing_date, line_no)
GROUP BY file_id, landing_date
