WITH lines AS (
    SELECT DISTINCT l.*, sold_at IS NULL OR amount IS NULL OR p.product_id IS NULL AS is_bad
    FROM invoice_lines l LEFT JOIN products p ON p.product_id = l.product_id
)
SELECT loaded_at::DATE AS load_date, count(*) AS line_count, count(*) FILTER (is_bad) AS bad_lines,
       if(bad_lines * 20 > line_count, 'held', 'published') AS outcome,
       if(outcome = 'held', 0, line_count - bad_lines) AS published_lines,
       if(outcome = 'held', 0, sum(amount) FILTER (NOT is_bad)) AS published_amount
FROM lines
GROUP BY load_date
