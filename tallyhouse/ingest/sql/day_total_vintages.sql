WITH accepted AS (
    SELECT load_id, load_date, row_number() OVER (PARTITION BY load_date ORDER BY turn) AS vintage
    FROM (${judged_loads})
    WHERE status = 'accepted'
), per_country AS (
    SELECT snapshot_date, vintage, load_id, country, round(max(cases))::BIGINT AS cases
    FROM load_rows JOIN accepted USING (load_id)
    GROUP BY ALL
    UNION ALL
    SELECT snapshot_date, 0, NULL, country, round(max(cases))::BIGINT
    FROM raw_snapshots SEMI JOIN accepted ON snapshot_date = load_date
    GROUP BY ALL
), versions AS (
    SELECT snapshot_date, vintage, load_id, count(country) AS countries,
           sum(cases) FILTER (country IS NOT NULL) AS total_cases
    FROM per_country
    GROUP BY ALL
)
SELECT *,
       total_cases - lag(total_cases) OVER (PARTITION BY snapshot_date ORDER BY vintage)
           AS revision,
       vintage = max(vintage) OVER (PARTITION BY snapshot_date) AS is_final
FROM versions
