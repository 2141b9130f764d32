WITH daily AS (
    SELECT depot_code, sold_at::DATE AS day, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM invoice_lines)
    WHERE sold_at IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT depot_code, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM daily))::DATE AS day
    FROM (SELECT DISTINCT depot_code FROM daily)
), dense AS (
    SELECT g.depot_code, g.day AS calendar_date, coalesce(amount, 0) AS amount
    FROM grid g LEFT JOIN daily d ON d.depot_code IS NOT DISTINCT FROM g.depot_code AND d.day = g.day
), totals AS (
    SELECT *,
           sum(amount) OVER (PARTITION BY depot_code, last_day(calendar_date) ORDER BY calendar_date) AS month_to_date,
           sum(amount) OVER (PARTITION BY depot_code, year(calendar_date) ORDER BY calendar_date) AS year_to_date,
           sum(amount) OVER (PARTITION BY depot_code ORDER BY calendar_date ROWS 27 PRECEDING) AS last_28_days
    FROM dense
)
SELECT t.*, earlier.year_to_date AS prior_year_to_date
FROM totals t
LEFT JOIN totals earlier
       ON earlier.depot_code IS NOT DISTINCT FROM t.depot_code
      AND earlier.calendar_date = t.calendar_date - INTERVAL 1 YEAR
