WITH matches AS (
    SELECT l.line_id, l.amount, date_trunc('month', l.sold_at)::DATE AS month_start,
           count(v.account_sk) AS natural_key,
           count(*) FILTER (v.is_current) AS current_flag,
           count(*) FILTER (l.sold_at::DATE BETWEEN v.valid_from::DATE AND coalesce(v.valid_to, 'infinity')::DATE)
               AS between_dates,
           count(*) FILTER (l.sold_at >= v.valid_from AND l.sold_at < coalesce(v.valid_to, 'infinity')) AS half_open
    FROM (SELECT DISTINCT * FROM invoice_lines) l LEFT JOIN account_versions v USING (account_id)
    WHERE l.sold_at IS NOT NULL
    GROUP BY l.line_id, l.amount, l.sold_at
)
SELECT join_style, month_start, count(*) AS line_count,
       count(*) FILTER (n = 0) AS lost_lines, count(*) FILTER (n > 1) AS multiplied_lines,
       coalesce(sum(amount), 0) AS true_amount, coalesce(sum(amount::DECIMAL(38, 2) * n), 0) AS joined_amount
FROM matches UNPIVOT (n FOR join_style IN (natural_key, current_flag, between_dates, half_open))
GROUP BY join_style, month_start
