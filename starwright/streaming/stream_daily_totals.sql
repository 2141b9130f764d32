SELECT depot_code, sold_at::DATE AS sale_date,
       count(*) FILTER (NOT is_late) AS on_time_lines, coalesce(sum(amount) FILTER (NOT is_late), 0) AS on_time_amount,
       count(*) FILTER (is_late) AS late_lines, coalesce(sum(amount) FILTER (is_late), 0) AS late_amount
FROM (SELECT DISTINCT *, loaded_at >= sold_at::DATE + INTERVAL 3 DAY AS is_late FROM invoice_lines)
WHERE sold_at IS NOT NULL
GROUP BY ALL
