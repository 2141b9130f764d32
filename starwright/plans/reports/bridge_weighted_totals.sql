WITH entries AS (
    SELECT DISTINCT account_id, upper(trim(unnest(string_split(rep_codes, ',')), ' ')) AS rep_code FROM accounts
), bridge AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS code_count FROM entries WHERE rep_code <> ''
), sales AS (
    SELECT account_id, sum(amount) AS amount FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY account_id
)
SELECT rep_code, count(*) AS account_count, coalesce(sum(amount), 0) AS impact_amount,
       coalesce(sum((amount * 1000000000000)::HUGEINT // code_count), 0) / 1e12 AS weighted_amount
FROM bridge LEFT JOIN sales USING (account_id)
GROUP BY rep_code
UNION ALL
SELECT NULL, (SELECT count(*) FROM accounts ANTI JOIN bridge USING (account_id)),
       coalesce(sum(amount), 0), coalesce(sum(amount), 0)::DOUBLE
FROM sales ANTI JOIN bridge USING (account_id)
