SELECT invoice_id, line_no, count(*) AS row_count, count(DISTINCT line_id) AS distinct_lines,
       CASE distinct_lines WHEN 1 THEN 'redelivery' WHEN row_count THEN 'collision' ELSE 'both' END AS cause
FROM invoice_lines
GROUP BY invoice_id, line_no
HAVING count(*) > 1
