WITH counted AS (
    SELECT DISTINCT invoice_id, revision, status, loaded_at
    FROM invoices r
    WHERE NOT EXISTS (FROM invoices h
                      WHERE h.invoice_id = r.invoice_id AND h.revision > r.revision AND h.loaded_at <= r.loaded_at)
), starts AS (
    FROM counted
    QUALIFY [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY invoice_id ORDER BY revision)
)
SELECT invoice_id, (row_number() OVER spans)::INT AS span_no, status, revision AS first_revision,
       loaded_at AS valid_from, lead(loaded_at) OVER spans AS valid_to,
       (epoch_us(valid_to) - epoch_us(loaded_at)) // 1000000 AS duration_seconds
FROM starts
WINDOW spans AS (PARTITION BY invoice_id ORDER BY revision)
