WITH sales AS (
    SELECT product_id, count(*) AS lines, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM invoice_lines)
    GROUP BY product_id
), stock AS (
    SELECT product_id, count(DISTINCT count_id) AS counts FROM stock_counts GROUP BY product_id
)
SELECT category,
       coalesce(sum(lines), 0)::BIGINT AS line_count,
       coalesce(sum(counts), 0)::BIGINT AS count_rows,
       coalesce(sum(lines * counts), 0)::BIGINT AS joined_rows,
       coalesce(sum(lines) FILTER (counts IS NULL), 0)::BIGINT AS lost_lines,
       coalesce(sum(counts) FILTER (lines IS NULL), 0)::BIGINT AS lost_counts,
       coalesce(sum(amount), 0) AS true_amount,
       coalesce(sum(amount * counts), 0) AS joined_amount
FROM products LEFT JOIN sales USING (product_id) LEFT JOIN stock USING (product_id)
GROUP BY category
