WITH feeds(table_name, delay) AS (
    SELECT 'invoice_lines', loaded_at::DATE - sold_at::DATE FROM (SELECT DISTINCT * FROM invoice_lines)
    UNION ALL SELECT 'invoices', loaded_at::DATE - issued_at::DATE FROM (SELECT DISTINCT * FROM invoices)
    UNION ALL SELECT 'account_log', loaded_at::DATE - changed_at::DATE FROM (SELECT DISTINCT * FROM account_log)
    UNION ALL SELECT 'stock_counts', loaded_at::DATE - counted_at::DATE FROM (SELECT DISTINCT * FROM stock_counts)
    UNION ALL
    SELECT 'shipment_events', loaded_at::DATE - occurred_at::DATE FROM (SELECT DISTINCT * FROM shipment_events)
), lookbacks AS (
    SELECT table_name, unnest([0, 1, 2, 7, 30]) AS lookback_days
    FROM unnest(['invoice_lines', 'invoices', 'account_log', 'stock_counts', 'shipment_events']) names(table_name)
)
SELECT table_name, lookback_days, count(is_row) AS row_count,
       count(is_row) FILTER (delay IS NULL OR delay > lookback_days) AS missed_rows,
       count(is_row) - count(delay) AS undated_rows, max(delay)::INT AS max_delay_days
FROM lookbacks LEFT JOIN (SELECT *, true AS is_row FROM feeds) USING (table_name)
GROUP BY table_name, lookback_days
