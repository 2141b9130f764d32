SELECT * EXCLUDE (op)
FROM (SELECT DISTINCT ON (account_id) op, account_id, change_id, changed_at, name, segment, city, credit_limit,
             max(loaded_at) OVER (PARTITION BY account_id) AS last_loaded_at
      FROM account_log
      ORDER BY account_id, changed_at DESC, change_id DESC)
WHERE op <> 'D'
