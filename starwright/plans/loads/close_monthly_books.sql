WITH counted AS (
    SELECT DISTINCT invoice_id, revision, loaded_at, status IS DISTINCT FROM 'void' AS books,
           date_trunc('month', issued_at)::DATE AS issue_month, coalesce(total, 0) AS amount
    FROM invoices r
    WHERE NOT EXISTS (FROM invoices h
                      WHERE h.invoice_id = r.invoice_id AND h.revision > r.revision AND h.loaded_at <= r.loaded_at)
), entries AS (
    SELECT invoice_id, revision, loaded_at, 'booking' AS entry_type, books, issue_month, amount FROM counted
    UNION ALL
    SELECT invoice_id, revision, loaded_at, 'reversal', lag(books) OVER life, lag(issue_month) OVER life,
           -lag(amount) OVER life
    FROM counted
    WINDOW life AS (PARTITION BY invoice_id ORDER BY revision)
)
SELECT invoice_id, revision, entry_type, issue_month,
       greatest(date_trunc('month', loaded_at)::DATE, issue_month) AS posting_month, amount::DECIMAL(18, 2) AS amount
FROM entries
WHERE books
