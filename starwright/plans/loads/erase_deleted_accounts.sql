WITH deleted AS (
    SELECT account_id
    FROM (SELECT DISTINCT ON (account_id) * FROM account_log ORDER BY account_id, changed_at DESC, change_id DESC)
    WHERE op = 'D'
), their_invoices AS (
    SELECT invoice_id FROM invoices WHERE account_id IN (FROM deleted)
), texts(table_name, is_covered, cells) AS (
    SELECT 'account_log', account_id IN (FROM deleted), [name, city] FROM account_log
    UNION ALL SELECT 'account_versions', account_id IN (FROM deleted), [name, city] FROM account_versions
    UNION ALL SELECT 'accounts', account_id IN (FROM deleted), [name, email, phone, street, city] FROM accounts
    UNION ALL SELECT 'invoices', invoice_id IN (FROM their_invoices), [note] FROM invoices
    UNION ALL SELECT 'shipment_events', invoice_id IN (FROM their_invoices), [payload] FROM shipment_events
), columns(table_name, column_name, place) AS (
    VALUES ('account_log', 'name', 1), ('account_log', 'city', 2),
           ('account_versions', 'name', 1), ('account_versions', 'city', 2),
           ('accounts', 'name', 1), ('accounts', 'email', 2), ('accounts', 'phone', 3), ('accounts', 'street', 4),
           ('accounts', 'city', 5), ('invoices', 'note', 1), ('shipment_events', 'payload', 1)
)
SELECT table_name, column_name, count(cells) AS row_count, count(*) FILTER (is_covered) AS covered_rows,
       count(cells[place]) FILTER (is_covered) AS erased_values,
       count(cells[place]) FILTER (is_covered IS NOT true) AS remaining_values
FROM columns LEFT JOIN texts USING (table_name)
GROUP BY table_name, column_name
