WITH counts(key_name, number, key_value, row_count) AS (
    SELECT 'invoice_id', invoice_id, invoice_id::VARCHAR, count(*) FROM invoice_lines GROUP BY ALL
    UNION ALL SELECT 'account_id', account_id, account_id::VARCHAR, count(*) FROM invoice_lines GROUP BY ALL
    UNION ALL SELECT 'product_id', product_id, product_id::VARCHAR, count(*) FROM invoice_lines GROUP BY ALL
    UNION ALL SELECT 'depot_code', NULL, depot_code, count(*) FROM invoice_lines GROUP BY ALL
    UNION ALL SELECT 'sold_date', NULL, sold_at::DATE::VARCHAR, count(*) FROM invoice_lines GROUP BY ALL
)
SELECT key_name,
       (row_number() OVER (candidate ORDER BY row_count DESC, number NULLS LAST, key_value NULLS LAST))::INT AS place,
       key_value, row_count, row_count / sum(row_count) OVER candidate AS share,
       count(*) OVER candidate AS distinct_values, share * distinct_values AS skew
FROM counts
WINDOW candidate AS (PARTITION BY key_name)
QUALIFY place <= 10
