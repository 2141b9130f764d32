SELECT date_trunc('month', issued_at)::DATE AS month_start, depot_code, count(*) AS invoice_count,
       coalesce(sum(h.total), 0) AS total, coalesce(sum(freight), 0) AS freight, max(h.total) AS largest_total
FROM (SELECT DISTINCT ON (invoice_id) * FROM invoices ORDER BY invoice_id, revision DESC) h
WHERE status IS DISTINCT FROM 'void'
GROUP BY ALL
