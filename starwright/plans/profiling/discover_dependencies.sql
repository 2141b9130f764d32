WITH revisions AS (
    SELECT DISTINCT invoice_id || '/' || revision AS row_key, invoice_id::VARCHAR AS invoice_id,
           account_id::VARCHAR AS account_id, depot_code, depot_name, depot_region, time_zone, currency, channel
    FROM invoices
), names AS (
    SELECT column_name AS name FROM (DESCRIBE SELECT * EXCLUDE (row_key) FROM revisions)
), cells AS (
    FROM revisions UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_key))))
), combinations AS (
    SELECT l.name AS lhs_column, r.name AS rhs_column, l.value AS lhs_value, r.value AS rhs_value, count(*) AS n
    FROM cells l JOIN cells r USING (row_key)
    GROUP BY ALL
), per_value AS (
    SELECT lhs_column, rhs_column, count(*) AS partners, sum(n) - max(n) AS violating
    FROM combinations
    GROUP BY lhs_column, rhs_column, lhs_value
)
SELECT l.name AS lhs_column, r.name AS rhs_column, count(partners) AS lhs_values,
       count(*) FILTER (partners > 1) AS broken_values, coalesce(sum(violating), 0)::BIGINT AS violating_rows,
       CASE WHEN violating_rows = 0 THEN 'exact'
            WHEN violating_rows * 50 <= (SELECT count(*) FROM revisions) THEN 'near'
            ELSE 'none' END AS verdict
FROM names l JOIN names r ON l.name <> r.name
LEFT JOIN per_value v ON v.lhs_column = l.name AND v.rhs_column = r.name
GROUP BY l.name, r.name
