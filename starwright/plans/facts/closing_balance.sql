WITH levels AS (
    SELECT DISTINCT ON (depot_code, product_id, day) depot_code, product_id, counted_at::DATE AS day, on_hand
    FROM stock_counts
    WHERE on_hand IS NOT NULL
    ORDER BY depot_code, product_id, day, counted_at DESC, count_id DESC
), days AS (
    SELECT depot_code, product_id,
           unnest(generate_series(min(day), (SELECT max(day) FROM levels), INTERVAL 1 DAY))::DATE AS day
    FROM levels
    GROUP BY depot_code, product_id
)
SELECT depot_code, days.day AS balance_date, sum(on_hand)::BIGINT AS closing_units, count(*) AS products_known
FROM days ASOF JOIN levels USING (depot_code, product_id, day)
GROUP BY ALL
