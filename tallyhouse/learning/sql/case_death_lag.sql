WITH changes AS (${snapshot_changes})
SELECT c.country_id, d.snapshot_date - c.snapshot_date AS lag_days, count(*) AS pairs,
       corr(c.new_cases, d.new_deaths) AS correlation
FROM changes c JOIN changes d USING (country_id)
WHERE lag_days BETWEEN 0 AND 21 AND c.new_cases IS NOT NULL AND d.new_deaths IS NOT NULL
GROUP BY c.country_id, lag_days
HAVING pairs >= 20 AND count(DISTINCT c.new_cases) > 1 AND count(DISTINCT d.new_deaths) > 1
QUALIFY row_number() OVER (
    PARTITION BY c.country_id ORDER BY round(correlation, 6) DESC, lag_days
) = 1
