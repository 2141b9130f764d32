WITH trimmed AS (
    SELECT row_id, trim(COLUMNS(['payment_no', 'invoice_no', 'paid_on', 'amount']), ' ') FROM payment_extract
), records AS (
    SELECT row_id,
           CASE WHEN regexp_full_match(payment_no, '[0-9]{1,18}') THEN 'number ' || payment_no::BIGINT
                WHEN regexp_matches(payment_no, '\p{Nd}') THEN 'number ' || payment_no
                ELSE 'row ' || row_id END AS payment,
           CASE WHEN regexp_full_match(invoice_no, '[0-9]{1,18}') THEN invoice_no::BIGINT END AS invoice_id,
           CASE WHEN regexp_full_match(amount, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN amount::DECIMAL(18, 2) END AS paid,
           CASE WHEN regexp_full_match(paid_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{8}')
                THEN try_strptime(paid_on, ['%Y-%m-%d', '%d/%m/%Y', '%Y%m%d'])::DATE END AS paid_date
    FROM trimmed
), payments AS (
    SELECT invoice_id, paid
    FROM (SELECT DISTINCT ON (payment) * FROM records
          ORDER BY payment, (invoice_id IS NOT NULL AND paid IS NOT NULL) DESC, row_id DESC)
    WHERE paid_date IS NULL OR paid_date <= DATE '2024-12-31'
), headers AS (
    SELECT DISTINCT ON (invoice_id) invoice_id, account_id, due_date, total, lower(trim(status, ' ')) AS state,
           state IS DISTINCT FROM 'void' AND (issued_at IS NULL OR issued_at::DATE <= DATE '2024-12-31') AS is_billed,
           DATE '2024-12-31' - due_date AS overdue
    FROM invoices
    ORDER BY invoice_id, revision DESC
), balances AS (
    SELECT *, total - (SELECT coalesce(sum(paid), 0) FROM payments p WHERE p.invoice_id = h.invoice_id) AS balance
    FROM headers h
    WHERE is_billed
), items AS (
    SELECT account_id,
           CASE WHEN total IS NULL THEN 'unknown_amount' WHEN balance < 0 THEN 'credit'
                WHEN state = 'paid' THEN 'marked_paid' ELSE 'open' END AS item_kind,
           CASE WHEN due_date IS NULL OR due_date IN (DATE '1900-01-01', DATE '9999-12-31') THEN 'unknown'
                WHEN overdue <= 0 THEN 'not_due' WHEN overdue <= 30 THEN '1_to_30' WHEN overdue <= 60 THEN '31_to_60'
                WHEN overdue <= 90 THEN '61_to_90' ELSE 'over_90' END AS age_band,
           balance
    FROM balances
    WHERE balance IS DISTINCT FROM 0
    UNION ALL
    SELECT account_id, 'unapplied_payment', NULL, -paid
    FROM payments LEFT JOIN headers USING (invoice_id)
    WHERE paid IS NULL OR is_billed IS NOT true
)
SELECT account_id, item_kind, age_band, count(*) AS item_count, coalesce(sum(balance), 0) AS amount
FROM items
GROUP BY ALL
