WITH winners AS (
    SELECT DISTINCT ON (account_id, budget_year, department) *
    FROM budget_sheet
    WHERE department <> 'ALL'
    ORDER BY account_id, budget_year, department, row_id DESC
), budgets AS (
    SELECT account_id, budget_year, unnest(generate_series(1, 12))::INT AS month_no, department,
           unnest([m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12]) AS budget
    FROM winners
), sales AS (
    SELECT account_id, year(sold_at) AS budget_year, month(sold_at) AS month_no, department, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM invoice_lines) JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT budgets.*, coalesce(amount, 0) AS actual, actual - budget AS deviation
FROM budgets LEFT JOIN sales USING (account_id, budget_year, month_no, department)
