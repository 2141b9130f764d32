SELECT DISTINCT ON (line_id) line_id,
       CASE WHEN sold_at IS NULL THEN 'no_time' WHEN amount IS NULL THEN 'no_amount' ELSE 'loaded' END AS outcome,
       CASE WHEN outcome = 'loaded' THEN coalesce(v.account_sk, -1) END AS account_sk,
       CASE WHEN outcome = 'loaded' THEN coalesce(p.product_id, -1) END AS product_key, amount
FROM invoice_lines l
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN account_versions v
       ON v.account_id = l.account_id AND valid_from <= sold_at AND sold_at < coalesce(valid_to, 'infinity')
ORDER BY line_id, valid_from DESC, v.account_sk DESC
