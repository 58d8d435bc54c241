WITH offenders AS (
    SELECT requested_country, snapshot_date, attempt, true AS is_object,
           string_agg(field_name, ',' ORDER BY field_no) FILTER (json_type IS NULL) AS missing,
           string_agg(field_name, ',' ORDER BY field_no) FILTER (
               json_type != 'null'
               AND if(field_name = 'country', json_type != 'string', ${amount(text)} IS NULL)
           ) AS bad
    FROM (SELECT * FROM (${json_objects}), (${source_fields}))
    LEFT JOIN (${json_fields}) USING (requested_country, snapshot_date, attempt, field_name)
    GROUP BY ALL
)
SELECT DISTINCT requested_country, snapshot_date, attempt,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN is_object IS NULL THEN 'not_object'
            WHEN missing IS NOT NULL THEN 'missing_fields'
            WHEN bad IS NOT NULL THEN 'bad_values' END AS fault,
       coalesce(missing, bad) AS faulty_fields
FROM api_responses
LEFT JOIN offenders USING (requested_country, snapshot_date, attempt)
WHERE fault IS NOT NULL
