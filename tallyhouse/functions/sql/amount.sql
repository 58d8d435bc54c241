-- Numeric text as a measure, and null for any other text.
CASE WHEN regexp_full_match($1, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
     THEN try_cast(trim($1) AS DECIMAL(38, 10)) END
