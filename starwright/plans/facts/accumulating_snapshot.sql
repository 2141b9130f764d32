WITH headers AS (
    SELECT DISTINCT ON (invoice_id) * FROM invoices ORDER BY invoice_id, revision DESC
), messages AS (
    SELECT invoice_id, lower(trim(milestone, ' ')) AS milestone, occurred_at FROM shipment_events
)
SELECT invoice_id, issued_at,
       min(occurred_at) FILTER (milestone = 'picked') AS picked_at,
       min(occurred_at) FILTER (milestone = 'shipped') AS shipped_at,
       min(occurred_at) FILTER (milestone = 'delivered') AS delivered_at,
       min(occurred_at) FILTER (milestone = 'returned') AS returned_at,
       CASE WHEN returned_at IS NOT NULL THEN 'returned' WHEN delivered_at IS NOT NULL THEN 'delivered'
            WHEN shipped_at IS NOT NULL THEN 'shipped' WHEN picked_at IS NOT NULL THEN 'picked'
            ELSE 'issued' END AS stage,
       (epoch_us(shipped_at) - epoch_us(issued_at)) // 60000000 AS minutes_to_ship,
       (epoch_us(delivered_at) - epoch_us(shipped_at)) // 60000000 AS minutes_to_deliver
FROM headers LEFT JOIN messages USING (invoice_id)
GROUP BY invoice_id, issued_at
