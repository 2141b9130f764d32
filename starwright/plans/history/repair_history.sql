WITH kept AS (
    SELECT DISTINCT ON (account_id, valid_from) account_sk, account_id, valid_from AS starts, valid_to AS ends,
           [trim(name, ' '), trim(segment, ' '), trim(city, ' ')] AS state
    FROM account_versions
    ORDER BY account_id, valid_from, account_sk DESC
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY starts)
              - row_number() OVER (PARTITION BY account_id, state ORDER BY starts) AS run,
           coalesce(lead(starts) OVER (PARTITION BY account_id ORDER BY starts),
                    CASE WHEN ends > starts AND year(ends) < 2099 THEN ends END) AS new_end
    FROM kept
)
SELECT first(account_sk ORDER BY starts) AS account_sk, account_id, min(starts) AS valid_from,
       last(new_end ORDER BY starts) AS valid_to, valid_to IS NULL AS is_current,
       state[1] AS name, state[2] AS segment, state[3] AS city, count(*) AS merged_rows
FROM numbered
GROUP BY account_id, state, run
