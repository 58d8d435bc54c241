WITH known AS (FROM (${snapshots}) WHERE cases IS NOT NULL), days AS (
    SELECT country_id,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM known
    GROUP BY country_id
)
SELECT d.*, calendar_date = b.snapshot_date AS observed, b.cases AS cases_carried,
       coalesce(
           ${ratio(
               b.cases::HUGEINT * (a.snapshot_date - calendar_date)
                   + a.cases::HUGEINT * (calendar_date - b.snapshot_date),
               a.snapshot_date - b.snapshot_date, 2)},
           b.cases) AS cases_interpolated
FROM days d
ASOF JOIN known b ON b.country_id = d.country_id AND calendar_date >= b.snapshot_date
ASOF JOIN known a ON a.country_id = d.country_id AND calendar_date <= a.snapshot_date
