WITH facts AS (
    SELECT DISTINCT line_id, product_id, loaded_at FROM invoice_lines WHERE product_id IS NOT NULL
    UNION ALL SELECT DISTINCT count_id, product_id, loaded_at FROM stock_counts
)
SELECT coalesce(p.product_id, f.product_id) AS product_id, p.product_id IS NULL AS is_inferred, name, category,
       count(loaded_at) AS fact_count, min(loaded_at) AS first_loaded_at
FROM products p FULL JOIN facts f ON p.product_id = f.product_id
GROUP BY ALL
