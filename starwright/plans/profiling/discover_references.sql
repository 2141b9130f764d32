WITH cells(name, value) AS (
    SELECT 'invoice_lines.invoice_id', invoice_id FROM invoice_lines
    UNION ALL SELECT 'invoice_lines.account_id', account_id FROM invoice_lines
    UNION ALL SELECT 'invoice_lines.product_id', product_id FROM invoice_lines
    UNION ALL SELECT 'invoices.invoice_id', invoice_id FROM invoices
    UNION ALL SELECT 'invoices.account_id', account_id FROM invoices
    UNION ALL SELECT 'accounts.account_id', account_id FROM accounts
    UNION ALL SELECT 'accounts.parent_id', parent_id FROM accounts
    UNION ALL SELECT 'account_versions.account_sk', account_sk FROM account_versions
    UNION ALL SELECT 'account_versions.account_id', account_id FROM account_versions
    UNION ALL SELECT 'products.product_id', product_id FROM products
    UNION ALL SELECT 'stock_counts.product_id', product_id FROM stock_counts
), held AS (
    SELECT name, value, count(*) OVER (PARTITION BY name) AS size,
           max(count(*)) OVER (PARTITION BY name) = 1 AS is_unique
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY name, value
)
SELECT c.name AS child_column, p.name AS parent_column, c.size AS child_values, count(*) AS shared_values,
       count(*) / c.size AS containment, p.is_unique AS parent_unique,
       p.is_unique AND count(*) * 10 >= c.size * 9 AS is_candidate
FROM held c JOIN held p ON c.value = p.value AND c.name <> p.name
GROUP BY c.name, p.name, c.size, p.is_unique
