WITH headers AS (
    SELECT DISTINCT ON (invoice_id) * FROM invoices ORDER BY invoice_id, revision DESC
), details AS (
    SELECT invoice_id, sum(amount) AS amount FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY invoice_id
), scores(check_name, checked, sound) AS (
    SELECT 'line_repeats', count(*), count(DISTINCT line_id) FROM invoice_lines
    UNION ALL
    SELECT 'line_invoice', count(*), count(*) FILTER (invoice_id IN (SELECT invoice_id FROM invoices))
    FROM invoice_lines
    UNION ALL
    SELECT 'line_product', count(*), count(*) FILTER (product_id IN (SELECT product_id FROM products))
    FROM invoice_lines
    UNION ALL
    SELECT 'line_account', count(*), count(*) FILTER (account_id IN (SELECT account_id FROM accounts))
    FROM invoice_lines
    UNION ALL
    SELECT 'line_amount', count(*), count(*) FILTER (amount = quantity * unit_price::DECIMAL(28, 2) - discount)
    FROM invoice_lines
    UNION ALL
    SELECT 'invoice_total', count(*), count(*) FILTER (total = coalesce(amount, 0))
    FROM headers LEFT JOIN details USING (invoice_id)
    UNION ALL
    SELECT 'product_hierarchy', count(*), count(*) FILTER (n <= 1)
    FROM (SELECT count(DISTINCT category) AS n FROM products WHERE subcategory IS NOT NULL GROUP BY subcategory)
    UNION ALL
    SELECT 'open_versions', count(*), count(*) FILTER (n <= 1)
    FROM (SELECT count(*) FILTER (valid_to IS NULL) AS n FROM account_versions GROUP BY account_id)
)
SELECT check_name, checked, checked - sound AS failed, checked = sound AS passed FROM scores
