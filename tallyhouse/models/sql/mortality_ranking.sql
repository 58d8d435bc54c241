SELECT row_number() OVER (ORDER BY rank_deaths_per_million, country_id) AS row_position,
       country_id, snapshot_date, deaths_per_one_million, rank_deaths_per_million
FROM (${country_latest})
