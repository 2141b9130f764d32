SELECT *
FROM (SELECT DISTINCT ON (invoice_id) invoice_id, revision, account_id, issued_at, status, total,
             min(loaded_at) OVER (PARTITION BY invoice_id) AS first_loaded_at,
             count(DISTINCT revision) OVER (PARTITION BY invoice_id) AS revisions_seen
      FROM invoices
      ORDER BY invoice_id, revision DESC)
WHERE status IS DISTINCT FROM 'void'
