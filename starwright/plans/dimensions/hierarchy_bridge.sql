WITH RECURSIVE walks(account_id, path, next_id) AS (
    SELECT account_id, [account_id], parent_id FROM accounts
    UNION ALL
    SELECT w.account_id, list_append(w.path, a.account_id), a.parent_id
    FROM walks w JOIN accounts a ON a.account_id = w.next_id
    WHERE NOT list_contains(w.path, a.account_id)
)
SELECT path[-1] AS ancestor_id, account_id AS descendant_id, (len(path) - 1)::INT AS distance,
       NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = w.next_id) AS ancestor_is_top,
       NOT EXISTS (SELECT 1 FROM accounts a WHERE a.parent_id = w.account_id) AS descendant_is_leaf
FROM walks w
