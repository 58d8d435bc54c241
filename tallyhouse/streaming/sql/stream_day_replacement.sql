SELECT * FROM (${final_load_rows})
