-- The landed rows, or none if a country is missing or repeated within a day.
SELECT * FROM (${extract_to_landing})
QUALIFY count(country) OVER () = count(*) OVER ()
    AND count(DISTINCT (snapshot_date, country)) OVER () = count(*) OVER ()
