SELECT requested_country, text AS answered_country, count(*) AS responses,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM (${json_fields})
WHERE field_name = 'country' AND json_type = 'string' AND text != requested_country
GROUP BY ALL
