WITH RECURSIVE extents AS (
    SELECT country_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
           first(population ORDER BY snapshot_date) AS first_population,
           last(population ORDER BY snapshot_date) AS last_population
    FROM (${snapshots})
    GROUP BY country_id
), links AS (
    SELECT unnest([a.country_id, b.country_id]) AS member,
           unnest([b.country_id, a.country_id]) AS linked
    FROM extents a
    JOIN extents b ON b.first_date = a.last_date + 1 AND b.first_population = a.last_population
    WHERE a.last_population > 0
), reach AS (
    SELECT country_id, country_id AS member FROM extents
    UNION
    SELECT country_id, linked FROM reach JOIN links USING (member)
)
SELECT c.country_id, c.first_date, c.last_date,
       first(member ORDER BY m.first_date, member) AS series_id, count(*) AS series_size
FROM reach JOIN extents c USING (country_id) JOIN extents m ON m.country_id = member
GROUP BY ALL
