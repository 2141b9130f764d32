SELECT grouping(year_no, depot_code, category)::INT AS rolled_up, year_no, depot_code, category,
       count(*) AS line_count, coalesce(sum(l.amount), 0) AS amount,
       count(DISTINCT invoice_id) AS invoice_count, count(DISTINCT account_id) AS account_count,
       list(l.amount ORDER BY l.amount NULLS LAST)[(count(l.amount) + 1) // 2] AS median_amount
FROM (SELECT DISTINCT *, year(sold_at)::INT AS year_no FROM invoice_lines) l LEFT JOIN products USING (product_id)
GROUP BY CUBE (year_no, depot_code, category)
HAVING count(*) > 0
