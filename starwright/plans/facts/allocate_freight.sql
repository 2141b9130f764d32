WITH headers AS (
    SELECT DISTINCT ON (invoice_id) * FROM invoices ORDER BY invoice_id, revision DESC
), lines AS (
    SELECT DISTINCT line_id, invoice_id, (abs(coalesce(amount, 0))::DECIMAL(38, 2) * 100)::HUGEINT AS cents
    FROM invoice_lines
), weighted AS (
    SELECT line_id, invoice_id, freight, (abs(freight)::DECIMAL(38, 2) * 100)::HUGEINT AS charge,
           CASE WHEN sum(cents) OVER (PARTITION BY invoice_id) = 0 THEN 1 ELSE cents END AS weight
    FROM lines LEFT JOIN headers USING (invoice_id)
), divided AS (
    SELECT *, charge * weight // sum(weight) OVER invoice AS whole_cents,
           charge * weight % sum(weight) OVER invoice AS remainder
    FROM weighted
    WINDOW invoice AS (PARTITION BY invoice_id)
), ranked AS (
    SELECT *, row_number() OVER (invoice ORDER BY remainder DESC, line_id) <= charge - sum(whole_cents) OVER invoice
              AS gets_cent
    FROM divided
    WINDOW invoice AS (PARTITION BY invoice_id)
)
SELECT line_id, invoice_id,
       ((sign(freight) * (whole_cents + gets_cent::INT))::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2) AS freight_share
FROM ranked
