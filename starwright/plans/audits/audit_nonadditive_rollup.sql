WITH lines AS (
    SELECT DISTINCT *, date_trunc('month', sold_at)::DATE AS month_start
    FROM invoice_lines
    WHERE sold_at IS NOT NULL AND amount IS NOT NULL
), months AS (
    SELECT depot_code, month_start, avg(amount) AS average, count(DISTINCT account_id) AS accounts
    FROM lines GROUP BY depot_code, month_start
), days AS (
    SELECT depot_code, month_start, count(DISTINCT account_id) AS accounts,
           (sum(amount) * 1000000000000)::HUGEINT // count(*) AS average_in_trillionths
    FROM lines GROUP BY depot_code, month_start, sold_at::DATE
)
SELECT m.depot_code, m.month_start, count(*) AS cell_count,
       m.average AS true_average, avg(d.average_in_trillionths) / 1e12 AS average_of_averages,
       m.accounts AS true_accounts, sum(d.accounts)::BIGINT AS summed_accounts
FROM months m JOIN days d ON m.depot_code IS NOT DISTINCT FROM d.depot_code AND m.month_start = d.month_start
GROUP BY ALL
