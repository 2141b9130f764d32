WITH counted AS (
    SELECT DISTINCT ON (depot_code, product_id, counted_at) count_id, depot_code, product_id, counted_at, on_hand
    FROM stock_counts
    WHERE on_hand IS NOT NULL
    ORDER BY depot_code, product_id, counted_at, count_id DESC
), moves AS (
    SELECT count_id, depot_code, product_id, counted_at, lag(counted_at) OVER shelf AS previous_at,
           on_hand::BIGINT - coalesce(lag(on_hand) OVER shelf, 0) AS net_change
    FROM counted
    WINDOW shelf AS (PARTITION BY depot_code, product_id ORDER BY counted_at)
), explained AS (
    SELECT m.*, coalesce(sum(quantity), 0)::BIGINT AS sold_units
    FROM moves m
    LEFT JOIN (SELECT DISTINCT * FROM invoice_lines) l
           ON l.depot_code = m.depot_code AND l.product_id = m.product_id
          AND sold_at > previous_at AND sold_at <= counted_at
    GROUP BY ALL
)
SELECT *, net_change + sold_units AS unexplained_units FROM explained
