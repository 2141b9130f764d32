SELECT date_trunc('month', sold_at)::DATE AS month_start,
       count(*) FILTER (NOT is_late) AS lines_before, count(*) AS lines_after,
       coalesce(sum(amount) FILTER (NOT is_late), 0) AS amount_before, coalesce(sum(amount), 0) AS amount_after,
       bool_or(is_late) AS restated
FROM (SELECT DISTINCT *, loaded_at >= TIMESTAMP '2024-12-01' AS is_late FROM invoice_lines)
GROUP BY ALL
