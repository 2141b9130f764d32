WITH RECURSIVE walks(account_id, path, next_id) AS (
    SELECT account_id, [account_id], merged_into FROM accounts
    UNION ALL
    SELECT w.account_id, list_append(w.path, a.account_id), a.merged_into
    FROM walks w JOIN accounts a ON a.account_id = w.next_id
    WHERE NOT list_contains(w.path, a.account_id)
), ends AS (
    SELECT DISTINCT ON (account_id) *, list_position(path, next_id) AS loop_start,
           list_min(path[coalesce(loop_start, len(path)):]) AS durable_id
    FROM walks
    ORDER BY account_id, len(path) DESC
), sales AS (
    SELECT account_id, count(DISTINCT line_id) AS n FROM invoice_lines GROUP BY account_id
)
SELECT account_id, durable_id, (list_position(path, durable_id) - 1)::INT AS hops,
       loop_start IS NOT NULL AS hit_loop, coalesce(n, 0) AS own_lines,
       (sum(coalesce(n, 0)) OVER (PARTITION BY durable_id))::BIGINT AS durable_lines
FROM ends LEFT JOIN sales USING (account_id)
