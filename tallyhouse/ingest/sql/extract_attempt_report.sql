WITH answers AS (
    SELECT DISTINCT requested_country, snapshot_date, attempt, fault,
           requested_country IN (SELECT country FROM watchlist) AS listed
    FROM api_responses
    LEFT JOIN (${payload_faults}) USING (requested_country, snapshot_date, attempt)
), attempts AS (
    SELECT snapshot_date, attempt,
           count(*) FILTER (listed AND fault IS NULL) AS good,
           count(*) FILTER (listed AND fault IS NOT NULL) AS bad,
           (SELECT count(*) FROM watchlist) - good - bad AS unasked,
           count(*) FILTER (NOT listed) AS unlisted,
           good = (SELECT count(*) FROM watchlist) AS passed
    FROM answers
    GROUP BY snapshot_date, attempt
)
SELECT *, passed AND attempt = max(attempt) FILTER (passed) OVER (PARTITION BY snapshot_date)
              AS taken
FROM attempts
