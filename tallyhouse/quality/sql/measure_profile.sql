WITH cells AS (
    SELECT *, CASE WHEN measure_name LIKE '%_per_people' THEN 1::HUGEINT << 31
                   WHEN measure_name NOT LIKE '%_million' THEN 1::HUGEINT << 63 END AS bound
    FROM (SELECT * EXCLUDE (snapshot_date, country) FROM raw_snapshots)
    UNPIVOT INCLUDE NULLS (value FOR measure_name IN (COLUMNS(*)))
)
SELECT measure_name,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value = 0) AS zero_count,
       count(*) FILTER (value < 0) AS negative_count,
       count(*) FILTER (value % 1 != 0) AS fraction_count,
       count(*) FILTER (round(value)::HUGEINT NOT BETWEEN -bound AND bound - 1) AS overflow_count,
       count(DISTINCT value) AS distinct_count,
       min(value) AS min_value,
       max(value) AS max_value
FROM cells
GROUP BY measure_name
