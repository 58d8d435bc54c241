SELECT * FROM load_rows
WHERE load_id IN (
    SELECT arg_max(load_id, turn) FROM (${judged_loads})
    WHERE status = 'accepted'
    GROUP BY load_date
)
