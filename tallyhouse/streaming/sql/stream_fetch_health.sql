SELECT window_start, count(*) AS responses,
       count(*) FILTER (http_status >= 400) AS http_errors,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       ${ratio(http_errors + timeouts, responses, 4)} AS failure_rate
FROM (
    SELECT http_status, unnest([newest, newest - INTERVAL 5 MINUTE]) AS window_start
    FROM (
        SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(fetched_at)))
                               AS newest
        FROM api_responses
    )
)
GROUP BY window_start
