SELECT month_start, depot_code, CASE WHEN month_start < DATE '2024-01-01' THEN 'summary' ELSE 'live' END AS tier,
       CASE WHEN month_start < DATE '2024-01-01' THEN count(DISTINCT sold_at::DATE) ELSE count(*) END AS stored_rows,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(amount), 0) AS amount,
       count(DISTINCT sold_at::DATE) AS active_days
FROM (SELECT DISTINCT *, date_trunc('month', sold_at)::DATE AS month_start FROM invoice_lines)
GROUP BY month_start, depot_code
