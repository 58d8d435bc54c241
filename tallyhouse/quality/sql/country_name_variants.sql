WITH spellings AS (
    SELECT country,
           regexp_replace(trim(lower(nfc_normalize(country)), ' '), ' +', ' ', 'g') AS normal_name,
           count(*) AS row_count
    FROM raw_snapshots
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT *, first(country) OVER (PARTITION BY normal_name ORDER BY row_count DESC, country)
              AS preferred_country
FROM spellings
QUALIFY count(*) OVER (PARTITION BY normal_name) > 1
