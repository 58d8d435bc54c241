SELECT row_number() OVER (ORDER BY stored) AS row_position, *
FROM raw_snapshots AS stored
