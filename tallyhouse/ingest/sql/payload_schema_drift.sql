SELECT snapshot_date, field_name, json_type, count(*) AS responses,
       field_name IN (SELECT field_name FROM (${source_fields})) AS required,
       min(snapshot_date) OVER (PARTITION BY field_name, json_type) AS first_seen
FROM (${json_fields})
GROUP BY snapshot_date, field_name, json_type
