-- The stored columns that come from the source, each with its camel-case name there.
SELECT row_number() OVER () AS field_no, column_name,
       list_reduce(string_split(column_name, '_'), lambda a, b: a || upper(b[1]) || b[2:])
           AS field_name
FROM (DESCRIBE SELECT * EXCLUDE (snapshot_date) FROM main.raw_snapshots)
