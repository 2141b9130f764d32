WITH compared AS (
    SELECT *, (SELECT max(coalesce(e.valid_to, 'infinity')) FROM account_versions e
               WHERE e.account_id = v.account_id AND coalesce(e.valid_to, 'infinity') > e.valid_from
                 AND (e.valid_from, e.account_sk) < (v.valid_from, v.account_sk)) AS covered_to
    FROM account_versions v
)
SELECT account_sk, account_id, valid_from, valid_to,
       CASE WHEN valid_to = valid_from THEN 'empty' WHEN valid_to < valid_from THEN 'inverted'
            WHEN valid_from < covered_to THEN 'overlap' WHEN valid_from > covered_to THEN 'gap' END AS flaw,
       CASE WHEN flaw = 'gap' THEN covered_to END AS gap_from
FROM compared
WHERE flaw IS NOT NULL
