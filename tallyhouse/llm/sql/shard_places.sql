WITH records AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 16 AS size FROM documents
), laid_out AS (
    SELECT *, sum(size) OVER (ORDER BY doc_id, size ROWS UNBOUNDED PRECEDING) AS reached
    FROM records
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY reached) - 1 AS slot
FROM (SELECT *, (2 * reached - size) * 40 // (2 * sum(size) OVER ()) AS shard FROM laid_out)
