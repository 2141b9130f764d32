WITH child_keys(child_column, value, matched) AS (
    SELECT 'invoice_lines.invoice_id', invoice_id, invoice_id IN (SELECT invoice_id FROM invoices)
    FROM invoice_lines
    UNION ALL
    SELECT 'invoice_lines.product_id', product_id, product_id IN (SELECT product_id FROM products)
    FROM invoice_lines
    UNION ALL
    SELECT 'invoice_lines.account_id', account_id, account_id IN (SELECT account_id FROM accounts)
    FROM invoice_lines
    UNION ALL
    SELECT 'shipment_events.invoice_id', invoice_id, invoice_id IN (SELECT invoice_id FROM invoices)
    FROM shipment_events
    UNION ALL
    SELECT 'stock_counts.product_id', product_id, product_id IN (SELECT product_id FROM products)
    FROM stock_counts
    UNION ALL
    SELECT 'accounts.parent_id', parent_id, parent_id IN (SELECT account_id FROM accounts)
    FROM accounts
), declared(child_column) AS (
    VALUES ('invoice_lines.invoice_id'), ('invoice_lines.product_id'), ('invoice_lines.account_id'),
           ('shipment_events.invoice_id'), ('stock_counts.product_id'), ('accounts.parent_id')
)
SELECT child_column,
       count(value) FILTER (matched) AS matched_rows,
       count(value) FILTER (NOT matched) AS orphan_rows,
       count(child_keys.child_column) - count(value) AS null_rows,
       count(DISTINCT value) FILTER (NOT matched) AS orphan_keys
FROM declared LEFT JOIN child_keys USING (child_column)
GROUP BY declared.child_column
