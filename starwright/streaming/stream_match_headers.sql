SELECT DISTINCT line_id, revision, l.invoice_id,
       (epoch_us(h.loaded_at) - epoch_us(l.loaded_at)) // 1000000 AS wait_seconds, revision IS NULL AS is_orphan
FROM invoice_lines l
LEFT JOIN invoices h
       ON h.invoice_id = l.invoice_id
      AND h.loaded_at BETWEEN l.loaded_at - INTERVAL 1 HOUR AND l.loaded_at + INTERVAL 1 HOUR
