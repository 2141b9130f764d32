WITH RECURSIVE paths(member_id, id_path) AS (
    SELECT account_id, [account_id] FROM accounts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT account_id, list_append(id_path, account_id) FROM paths JOIN accounts ON parent_id = member_id
)
SELECT account_id, coalesce(id_path[1], member_id, -1) AS level_1, coalesce(id_path[2], member_id, -1) AS level_2,
       coalesce(id_path[3], member_id, -1) AS level_3, coalesce(id_path[4], member_id, -1) AS level_4,
       (len(id_path) - 1)::INT AS depth, id_path
FROM accounts LEFT JOIN paths ON member_id = account_id
