WITH texts AS (FROM (${json_fields}) WHERE json_type = 'string'), continents AS (
    SELECT DISTINCT ON (n.text) n.text AS country_id, c.text AS continent
    FROM texts n JOIN texts c USING (requested_country, snapshot_date, attempt)
    WHERE n.field_name = 'country' AND c.field_name = 'continent'
    ORDER BY snapshot_date DESC, attempt DESC, continent
)
SELECT snapshot_date, continent, count(*) AS countries_reporting,
       sum(cases) AS total_cases, sum(deaths) AS total_deaths,
       ${ratio(sum(deaths), sum(cases), 4)} AS case_fatality_rate
FROM (${snapshots}) LEFT JOIN continents USING (country_id)
GROUP BY snapshot_date, continent
