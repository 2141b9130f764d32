WITH days(column_name, stored_date, row_count) AS (
    SELECT 'invoices.issued_at', issued_at::DATE, count(*) FROM invoices GROUP BY ALL
    UNION ALL SELECT 'invoices.due_date', due_date, count(*) FROM invoices GROUP BY ALL
    UNION ALL SELECT 'account_versions.valid_from', valid_from::DATE, count(*) FROM account_versions GROUP BY ALL
    UNION ALL SELECT 'account_versions.valid_to', valid_to::DATE, count(*) FROM account_versions GROUP BY ALL
    UNION ALL SELECT 'invoice_lines.sold_at', sold_at::DATE, count(*) FROM invoice_lines GROUP BY ALL
    UNION ALL SELECT 'shipment_events.occurred_at', occurred_at::DATE, count(*) FROM shipment_events GROUP BY ALL
), steps AS (
    SELECT *, stored_date - lag(stored_date) OVER (PARTITION BY column_name ORDER BY stored_date) AS step
    FROM days
    WHERE stored_date IS NOT NULL
), eras AS (
    SELECT *, count(*) FILTER (step > 3653) OVER (PARTITION BY column_name ORDER BY stored_date) AS era FROM steps
), real_eras AS (
    SELECT DISTINCT ON (column_name) column_name, era, min(stored_date) AS real_from, max(stored_date) AS real_to
    FROM eras
    GROUP BY column_name, era
    ORDER BY column_name, count(*) DESC, era
)
SELECT column_name, stored_date, row_count, real_from, real_to
FROM eras JOIN real_eras USING (column_name)
WHERE eras.era <> real_eras.era
