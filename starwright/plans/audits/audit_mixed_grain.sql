WITH sheet AS (
    SELECT account_id, budget_year, department IS NOT DISTINCT FROM 'ALL' AS is_total,
           coalesce(list_sum([m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12]), 0) AS yearly,
           row_id = max(row_id) OVER (PARTITION BY account_id, budget_year, department) AS in_force
    FROM budget_sheet
)
SELECT account_id, budget_year,
       CASE WHEN bool_and(is_total) THEN 'total_only' WHEN bool_or(is_total) THEN 'mixed' ELSE 'detail_only' END
           AS grain,
       sum(yearly) FILTER (in_force AND is_total) AS stated_total,
       sum(yearly) FILTER (in_force AND NOT is_total) AS detail_total,
       sum(yearly) AS naive_total,
       naive_total - coalesce(detail_total, stated_total) AS overcount,
       stated_total = detail_total AS totals_agree
FROM sheet
GROUP BY account_id, budget_year
