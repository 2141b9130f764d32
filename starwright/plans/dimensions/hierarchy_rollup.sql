WITH RECURSIVE families(head_id, member_id) AS (
    SELECT account_id, account_id FROM accounts
    UNION
    SELECT head_id, account_id FROM families JOIN accounts ON parent_id = member_id
)
SELECT head_id AS account_id, coalesce(sum(amount) FILTER (member_id = head_id), 0) AS own_amount,
       count(DISTINCT member_id) AS family_size, count(line_id) AS family_lines,
       coalesce(sum(amount), 0) AS family_amount
FROM families LEFT JOIN (SELECT DISTINCT * FROM invoice_lines) l ON l.account_id = member_id
GROUP BY head_id
