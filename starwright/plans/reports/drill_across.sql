WITH headers AS (
    SELECT DISTINCT ON (invoice_id) * FROM invoices ORDER BY invoice_id, revision DESC
), facts AS (
    SELECT account_id, issued_at AS instant, invoice_id, freight FROM headers
    UNION ALL BY NAME
    SELECT DISTINCT account_id, sold_at AS instant, line_id, amount FROM invoice_lines
    UNION ALL BY NAME
    SELECT DISTINCT account_id, occurred_at AS instant, message_id
    FROM shipment_events LEFT JOIN headers USING (invoice_id)
)
SELECT account_id, date_trunc('month', instant)::DATE AS month_start,
       count(invoice_id) AS invoice_count, coalesce(sum(freight), 0) AS freight,
       count(line_id) AS line_count, coalesce(sum(amount), 0) AS amount, count(message_id) AS message_count
FROM facts
GROUP BY ALL
