SELECT account_id, change_id, changed_at, name, segment, city, credit_limit, risk_score
FROM (SELECT DISTINCT ON (account_id) * FROM account_log ORDER BY account_id, changed_at DESC, change_id DESC)
WHERE op <> 'D'
