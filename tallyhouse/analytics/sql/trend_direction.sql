WITH aged AS (
    SELECT *, max(place) OVER (PARTITION BY country_id) - place AS age FROM (${snapshot_changes})
), periods AS (
    SELECT *, if(age < 7, new_cases, NULL) AS recent,
           if(age BETWEEN 7 AND 13, new_cases, NULL) AS earlier
    FROM aged
)
SELECT country_id, max(snapshot_date) AS snapshot_date,
       ${ratio(sum(recent), count(recent), 2)} AS recent_avg,
       ${ratio(sum(earlier), count(earlier), 2)} AS earlier_avg,
       CASE sign(recent_avg - earlier_avg) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling'
                                           WHEN 0 THEN 'flat' ELSE 'unknown' END AS direction
FROM periods
GROUP BY country_id
