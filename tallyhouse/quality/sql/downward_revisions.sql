WITH counters AS (
    SELECT country_id, snapshot_date, counter,
           lag(snapshot_date) OVER series AS previous_date,
           lag(value) OVER series AS previous_value,
           value AS revised_value
    FROM (${snapshots})
    UNPIVOT INCLUDE NULLS (value FOR counter IN (cases, deaths, recovered, tests))
    WINDOW series AS (PARTITION BY country_id, counter ORDER BY snapshot_date)
)
SELECT *,
       (SELECT min(l.snapshot_date) FROM counters l
        WHERE l.country_id = f.country_id AND l.counter = f.counter
          AND l.snapshot_date > f.snapshot_date AND l.revised_value >= f.previous_value)
           AS regained_date
FROM counters f
WHERE revised_value < previous_value
