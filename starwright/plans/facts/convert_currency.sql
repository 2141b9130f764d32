WITH headers AS (
    SELECT DISTINCT ON (invoice_id) invoice_id, upper(trim(currency, ' ')) AS currency, issued_at::DATE AS day, total
    FROM invoices
    ORDER BY invoice_id, revision DESC
)
SELECT DISTINCT ON (invoice_id) invoice_id, h.currency, rate_date, rate, total,
       round(total::DECIMAL(20, 2) * rate, 2)::DECIMAL(38, 2) AS billed_total
FROM headers h LEFT JOIN fx_rates r ON r.currency = h.currency AND rate > 0 AND rate_date BETWEEN day - 7 AND day
ORDER BY invoice_id, rate_date DESC
