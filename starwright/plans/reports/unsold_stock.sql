WITH counts AS (
    FROM stock_counts WHERE on_hand IS NOT NULL
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(counted_at)), max(counted_at), INTERVAL 1 MONTH))::DATE
           AS month_start
    FROM counts
), stocked AS (
    SELECT depot_code, product_id, month_start, last(on_hand ORDER BY counted_at, count_id) AS units
    FROM months JOIN counts ON counted_at < month_start + INTERVAL 1 MONTH
    GROUP BY depot_code, product_id, month_start
    HAVING units > 0 AND last(on_hand ORDER BY counted_at, count_id) FILTER (counted_at < month_start) > 0
), sold AS (
    SELECT DISTINCT depot_code, product_id, date_trunc('month', sold_at)::DATE AS month_start, true AS has_sold
    FROM invoice_lines
    WHERE quantity > 0
)
SELECT depot_code, month_start, category, count(*) AS stocked_products,
       count(*) - count(has_sold) AS unsold_products,
       coalesce(sum(units) FILTER (has_sold IS NULL), 0)::BIGINT AS unsold_units
FROM stocked LEFT JOIN sold USING (depot_code, product_id, month_start) LEFT JOIN products USING (product_id)
GROUP BY ALL
