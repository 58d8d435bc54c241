SELECT * EXCLUDE (requested_country, attempt) REPLACE (nullif(country, '') AS country)
FROM (${decode_payloads})
SEMI JOIN (FROM (${extract_attempt_report}) WHERE taken) USING (snapshot_date, attempt)
WHERE requested_country IN (SELECT country FROM watchlist)
