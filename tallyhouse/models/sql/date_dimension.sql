SELECT DISTINCT snapshot_date AS date_id,
       year(snapshot_date) AS year,
       month(snapshot_date) AS month,
       day(snapshot_date) AS day,
       isodow(snapshot_date) AS day_of_week,
       strftime(snapshot_date, '%Y-%m') AS year_month
FROM raw_snapshots
