SELECT DISTINCT ON (line_id) line_id, l.account_id, sold_at, coalesce(v.account_sk, -1) AS account_sk, segment
FROM invoice_lines l
LEFT JOIN account_versions v
       ON v.account_id = l.account_id AND valid_from <= sold_at AND sold_at < coalesce(valid_to, 'infinity')
ORDER BY line_id, valid_from DESC, v.account_sk DESC
