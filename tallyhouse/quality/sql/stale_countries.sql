WITH changes AS (${snapshot_changes}), flat_runs AS (
    SELECT country_id, count(*) AS run_length, max(snapshot_date) AS snapshot_date
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY country_id ORDER BY place) AS run
        FROM changes
        WHERE new_cases = 0
    )
    GROUP BY country_id, run
)
SELECT country_id,
       max(snapshot_date) AS last_snapshot_date,
       (SELECT max(snapshot_date) FROM changes) - max(snapshot_date) AS days_silent,
       max(snapshot_date) FILTER (new_cases != 0) AS last_change_date,
       coalesce(max(run_length), 0) AS longest_flat_run,
       arg_max(coalesce(run_length, 0), snapshot_date) AS current_flat_run
FROM changes LEFT JOIN flat_runs USING (country_id, snapshot_date)
GROUP BY country_id
