WITH used AS (
    SELECT DISTINCT line_id, product_id, unit_price FROM invoice_lines WHERE product_id IS NOT NULL AND unit_price > 0
), products AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price,
           count(*) AS product_lines
    FROM used
    GROUP BY product_id
)
SELECT line_id, product_id, unit_price, usual_price, product_lines,
       CASE WHEN unit_price > usual_price THEN 'too_high' ELSE 'too_low' END AS flaw,
       unit_price::DOUBLE / usual_price::DOUBLE AS ratio
FROM used JOIN products USING (product_id)
WHERE product_lines >= 3
  AND (unit_price >= usual_price::DECIMAL(30, 2) * 10 OR unit_price::DECIMAL(30, 2) * 10 <= usual_price)
