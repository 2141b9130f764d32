WITH daily AS (
    SELECT depot_code, sold_at::DATE AS day, count(DISTINCT line_id) AS n
    FROM invoice_lines
    WHERE depot_code IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT depot_code, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily
    GROUP BY depot_code
), days AS (
    SELECT depot_code, day, n,
           avg(coalesce(n, 0)) OVER (PARTITION BY depot_code, isodow(day)) AS usual,
           count(n) OVER (PARTITION BY depot_code ORDER BY day) AS run
    FROM spans LEFT JOIN daily USING (depot_code, day)
)
SELECT depot_code, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days,
       sum(usual) AS expected_lines
FROM days
WHERE n IS NULL
GROUP BY depot_code, run
