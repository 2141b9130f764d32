WITH RECURSIVE contacts AS (
    SELECT account_id, lower(trim(email, ' ')) AS contact FROM accounts WHERE contains(email, '@')
    UNION ALL
    SELECT account_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM accounts
    WHERE length(digits) >= 7 AND regexp_matches(digits, '[1-9]')
), linked(account_id, other_id) AS (
    SELECT account_id, account_id FROM accounts
    UNION
    SELECT l.account_id, b.account_id
    FROM linked l JOIN contacts a ON a.account_id = l.other_id JOIN contacts b ON b.contact = a.contact
)
SELECT l.account_id, min(other_id) AS group_id, count(*) AS group_size,
       first(trim(name, ' ') ORDER BY other_id) FILTER (trim(name, ' ') <> '') AS golden_name
FROM linked l JOIN accounts a ON a.account_id = l.other_id
GROUP BY l.account_id
