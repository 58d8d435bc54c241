WITH offered AS (${final_load_rows}), sides AS (
    SELECT load_id IS NULL AS is_stored, snapshot_date, country AS country_id,
           round(max(COLUMNS('^(cases|deaths|tests)$')))::BIGINT
    FROM (FROM offered UNION ALL BY NAME FROM raw_snapshots SEMI JOIN offered USING (snapshot_date))
    WHERE country IS NOT NULL
    GROUP BY ALL
)
SELECT snapshot_date, country_id,
       CASE WHEN s.is_stored IS NULL THEN 'added' WHEN l.is_stored IS NULL THEN 'removed'
            ELSE 'changed' END AS difference,
       s.cases AS stored_cases, l.cases AS loaded_cases,
       s.deaths AS stored_deaths, l.deaths AS loaded_deaths,
       s.tests AS stored_tests, l.tests AS loaded_tests
FROM (FROM sides WHERE is_stored) s
FULL JOIN (FROM sides WHERE NOT is_stored) l USING (snapshot_date, country_id)
WHERE difference != 'changed' OR s.cases IS DISTINCT FROM l.cases
   OR s.deaths IS DISTINCT FROM l.deaths OR s.tests IS DISTINCT FROM l.tests
