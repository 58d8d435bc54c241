WITH loads AS (${judged_loads}), counted AS (
    SELECT load_id, load_date, status, rows_offered,
           coalesce(
               (SELECT arg_max(e.rows_offered, e.turn) FROM loads e
                WHERE e.load_date = l.load_date AND e.turn < l.turn AND e.status = 'accepted'),
               (SELECT count(*) FROM raw_snapshots WHERE snapshot_date = load_date)
           ) AS rows_before
    FROM loads l
)
SELECT *, if(status = 'accepted', rows_offered, rows_before) AS rows_after FROM counted
