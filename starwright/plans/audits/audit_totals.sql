WITH headers AS (
    SELECT DISTINCT ON (invoice_id) * FROM invoices ORDER BY invoice_id, revision DESC
), details AS (
    SELECT invoice_id, coalesce(sum(amount), 0) AS detail_total, count(*) AS n
    FROM (SELECT DISTINCT * FROM invoice_lines)
    GROUP BY invoice_id
)
SELECT invoice_id,
       CASE WHEN revision IS NULL THEN 'no_header'
            WHEN n IS NULL THEN 'no_lines'
            WHEN total IS NULL THEN 'null_total'
            WHEN abs(total - detail_total) > 0.01 THEN 'mismatch' END AS problem,
       total AS header_total, detail_total, coalesce(n, 0) AS line_count, total - detail_total AS difference
FROM headers FULL JOIN details USING (invoice_id)
WHERE problem IS NOT NULL
