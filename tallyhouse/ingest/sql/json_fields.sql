SELECT requested_country, snapshot_date, attempt, field.key AS field_name,
       CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
                       WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                       ELSE lower(field.type) END AS json_type,
       field.value ->> '$' AS text
FROM (${json_objects}), json_each(CASE WHEN json_valid(body) THEN body END) field
QUALIFY field.id = max(field.id) OVER (
    PARTITION BY requested_country, snapshot_date, attempt, field.key
)
