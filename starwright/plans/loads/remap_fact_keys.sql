WITH kept AS (
    SELECT DISTINCT ON (account_id, valid_from) account_sk, account_id, valid_from,
           [trim(name, ' '), trim(segment, ' '), trim(city, ' ')] AS state
    FROM account_versions
    ORDER BY account_id, valid_from, account_sk DESC
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY valid_from)
              - row_number() OVER (PARTITION BY account_id, state ORDER BY valid_from) AS run
    FROM kept
), heirs AS (
    SELECT account_id, valid_from,
           first(account_sk) OVER (PARTITION BY account_id, state, run ORDER BY valid_from) AS heir
    FROM numbered
), moved AS (
    SELECT fact_id, date_trunc('month', sale_date)::DATE AS month_start, account_sk AS old_sk, heir, amount
    FROM sales_facts
    LEFT JOIN (SELECT account_sk, heir FROM account_versions JOIN heirs USING (account_id, valid_from)) USING (account_sk)
)
SELECT fact_id, month_start, coalesce(heir, old_sk) AS account_sk, amount,
       bool_or(coalesce(heir <> old_sk, false)) OVER (PARTITION BY month_start) AS restated
FROM moved
