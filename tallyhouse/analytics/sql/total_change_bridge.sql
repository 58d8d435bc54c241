WITH known AS (FROM (${snapshots}) WHERE cases IS NOT NULL), days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM known
    GROUP BY snapshot_date
    QUALIFY previous_date IS NOT NULL
), later AS (
    SELECT days.*, country_id, cases FROM days JOIN known USING (snapshot_date)
), earlier AS (
    SELECT days.*, country_id, cases AS previous
    FROM days JOIN known ON known.snapshot_date = previous_date
)
SELECT snapshot_date, previous_date, sum(cases) AS total_cases, sum(previous) AS previous_total,
       coalesce(sum(cases - previous), 0) AS continuing_change,
       coalesce(sum(cases) FILTER (previous IS NULL), 0) AS entered_cases,
       coalesce(sum(previous) FILTER (cases IS NULL), 0) AS departed_cases
FROM later FULL JOIN earlier USING (snapshot_date, previous_date, country_id)
GROUP BY ALL
