WITH facts AS (
    SELECT DISTINCT ON (line_id) l.*, coalesce(op <> 'D', false) AS has_account,
           CASE WHEN op <> 'D' THEN segment END AS segment
    FROM invoice_lines l LEFT JOIN account_log c ON c.account_id = l.account_id AND changed_at <= sold_at
    ORDER BY line_id, changed_at DESC, change_id DESC
)
SELECT date_trunc('month', sold_at)::DATE AS month_start, segment, category, count(*) AS line_count,
       coalesce(sum(amount), 0) AS amount, count(*) FILTER (NOT has_account) AS unknown_accounts,
       count(*) - count(p.product_id) AS unknown_products
FROM facts f LEFT JOIN products p ON p.product_id = f.product_id
GROUP BY ALL
