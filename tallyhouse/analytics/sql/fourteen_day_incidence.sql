WITH known AS (FROM (${snapshots}) WHERE cases IS NOT NULL)
SELECT s.country_id, s.snapshot_date, b.snapshot_date AS base_date,
       s.cases - b.cases AS cases_gained,
       ${ratio(100000::HUGEINT * cases_gained, s.population, 2)} AS incidence
FROM known s
ASOF LEFT JOIN known b ON b.country_id = s.country_id AND s.snapshot_date - 14 >= b.snapshot_date
