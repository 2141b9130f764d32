WITH at_sale AS (
    SELECT DISTINCT ON (line_id) l.*, CASE WHEN op <> 'D' THEN segment END AS segment_then
    FROM invoice_lines l LEFT JOIN account_log c ON c.account_id = l.account_id AND changed_at <= sold_at
    WHERE sold_at IS NOT NULL
    ORDER BY line_id, changed_at DESC, change_id DESC
), today AS (
    SELECT DISTINCT ON (account_id) account_id, CASE WHEN op <> 'D' THEN segment END AS segment_now
    FROM account_log
    ORDER BY account_id, changed_at DESC, change_id DESC
)
SELECT year(sold_at)::INT AS year_no, segment_then, segment_now, count(*) AS line_count,
       count(DISTINCT account_id) AS account_count, coalesce(sum(amount), 0) AS amount
FROM at_sale LEFT JOIN today USING (account_id)
GROUP BY ALL
