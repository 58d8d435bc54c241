WITH judged AS (
    SELECT snapshot_date,
           active = cases - deaths - recovered AS active_balance,
           deaths <= cases AS deaths_within_cases,
           cases <= tests AS cases_within_tests,
           cases <= population AS cases_within_population,
           CASE WHEN population > 0
                THEN abs(cases_per_one_million * population - 1000000 * cases) <= population
           END AS cases_rate
    FROM raw_snapshots
)
SELECT snapshot_date, rule_name, count(holds) AS tested, count(*) FILTER (NOT holds) AS failed
FROM judged UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(* EXCLUDE snapshot_date)))
GROUP BY ALL
