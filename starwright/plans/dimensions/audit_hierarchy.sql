WITH RECURSIVE walks(account_id, path, next_id) AS (
    SELECT account_id, [account_id], parent_id FROM accounts
    UNION ALL
    SELECT w.account_id, list_append(w.path, a.account_id), a.parent_id
    FROM walks w JOIN accounts a ON a.account_id = w.next_id
    WHERE NOT list_contains(w.path, a.account_id)
), ends AS (
    SELECT DISTINCT ON (account_id) *, list_position(path, next_id) AS loop_start
    FROM walks
    ORDER BY account_id, len(path) DESC
)
SELECT account_id,
       CASE WHEN next_id IS NULL THEN 'rooted' WHEN loop_start IS NULL THEN 'dangling'
            WHEN loop_start = 1 THEN 'in_loop' ELSE 'under_loop' END AS verdict,
       list_min(path[coalesce(loop_start, len(path)):]) AS top_id,
       (coalesce(loop_start, len(path)) - 1)::INT AS depth
FROM ends
