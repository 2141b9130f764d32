WITH members(account_id, account_sk) AS (
    SELECT account_id, account_sk FROM account_versions
    UNION ALL SELECT account_id, NULL FROM accounts
    UNION ALL SELECT account_id, NULL FROM account_log
)
SELECT account_id, min(account_sk) AS existing_key, existing_key IS NULL AS is_new FROM members GROUP BY account_id
