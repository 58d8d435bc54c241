SELECT snapshot_date, * EXCLUDE snapshot_date
FROM (${decode_payloads})
QUALIFY attempt = max(attempt) OVER (PARTITION BY snapshot_date, requested_country)
