WITH states AS (
    SELECT account_id, changed_at, name, segment, city, credit_limit::VARCHAR AS credit_limit,
           risk_score::VARCHAR AS risk_score
    FROM (SELECT DISTINCT ON (account_id, changed_at) * FROM account_log
          ORDER BY account_id, changed_at, change_id DESC)
    WHERE op <> 'D'
), changes AS (
    SELECT account_id, changed_at, attribute_name
    FROM states UNPIVOT INCLUDE NULLS (value FOR attribute_name IN (name, segment, city, credit_limit, risk_score))
    WINDOW steps AS (PARTITION BY account_id, attribute_name ORDER BY changed_at)
    QUALIFY row_number() OVER steps > 1 AND value IS DISTINCT FROM lag(value) OVER steps
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, changed_at) AS in_step,
           count(*) OVER (PARTITION BY account_id, attribute_name) AS in_account
    FROM changes
), attributes(attribute_name) AS (
    VALUES ('name'), ('segment'), ('city'), ('credit_limit'), ('risk_score')
)
SELECT attribute_name, count(account_id) AS change_count, count(*) FILTER (in_step = 1) AS sole_changes,
       count(DISTINCT account_id) AS accounts_changed, coalesce(max(in_account), 0) AS max_changes
FROM attributes LEFT JOIN counted USING (attribute_name)
GROUP BY attribute_name
