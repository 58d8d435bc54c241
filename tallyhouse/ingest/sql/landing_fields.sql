-- Each data line with its unquoted fields, which are null unless there are exactly 17.
WITH split AS (
    SELECT *, rtrim(line_text, chr(13)) || ',' AS line,
           regexp_extract_all(line, '("([^"]|"")*"|[^,"]+("[^,"]*"[^,"]*)*|),', 1) AS found
    FROM landing_lines
    WHERE line_no != 1
)
SELECT file_id, line_no, landing_date,
       CASE WHEN len(found) = 17 AND array_to_string(found, ',') || ',' = line THEN [
           if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN found
       ] END AS fields
FROM split
