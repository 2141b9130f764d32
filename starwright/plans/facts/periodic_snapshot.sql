WITH levels AS (
    SELECT depot_code, product_id, counted_at::DATE AS day, last(on_hand ORDER BY counted_at, count_id) AS units,
           count(DISTINCT count_id) AS counts
    FROM stock_counts
    WHERE on_hand IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT depot_code, product_id,
           unnest(generate_series(min(day), (SELECT last_day(max(day)) FROM levels), INTERVAL 1 DAY))::DATE AS day
    FROM levels
    GROUP BY depot_code, product_id
), months AS (
    SELECT depot_code, product_id, date_trunc('month', days.day)::DATE AS month_start,
           arg_max(units, days.day) AS closing_units, avg(units) AS average_units,
           coalesce(sum(counts) FILTER (levels.day = days.day), 0)::BIGINT AS counts_taken
    FROM days ASOF JOIN levels USING (depot_code, product_id, day)
    GROUP BY 1, 2, 3
)
SELECT depot_code, product_id, month_start,
       lag(closing_units) OVER (PARTITION BY depot_code, product_id ORDER BY month_start) AS opening_units,
       closing_units, average_units, counts_taken
FROM months
