WITH judged AS (
    SELECT *,
           CASE WHEN fields[1] != landing_date::VARCHAR THEN 1
                ELSE [n FOR n IN range(3, 18)
                      IF fields[n] != '' AND ${amount(fields[n])} IS NULL][1]
           END AS field_no
    FROM (${landing_fields})
)
SELECT file_id, line_no, landing_date,
       CASE WHEN fields IS NULL THEN 'shape' WHEN field_no = 1 THEN 'date' ELSE 'number' END
           AS fault,
       field_no
FROM judged
WHERE fields IS NULL OR field_no IS NOT NULL
