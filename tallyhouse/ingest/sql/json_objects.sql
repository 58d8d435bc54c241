SELECT DISTINCT * FROM api_responses
WHERE http_status < 400 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
