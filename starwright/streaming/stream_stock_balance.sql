WITH levels AS (
    SELECT DISTINCT ON (depot_code, product_id) *
    FROM stock_counts
    WHERE on_hand IS NOT NULL
    ORDER BY depot_code, product_id, counted_at DESC, count_id DESC
)
SELECT depot_code, category, sum(on_hand)::BIGINT AS units, count(*) AS products_known,
       count(*) FILTER (on_hand <= 0) AS out_of_stock, max(counted_at) AS as_of
FROM levels LEFT JOIN products USING (product_id)
GROUP BY ALL
