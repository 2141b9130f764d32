WITH open_versions AS (
    SELECT DISTINCT ON (account_id) * FROM account_versions
    WHERE valid_to IS NULL
    ORDER BY account_id, valid_from DESC, account_sk DESC
), compared AS (
    SELECT e.account_id AS extract_id, v.account_id AS stored_id, account_sk,
           concat_ws(',', CASE WHEN trim(e.name, ' ') IS DISTINCT FROM trim(v.name, ' ') THEN 'name' END,
                          CASE WHEN trim(e.segment, ' ') IS DISTINCT FROM trim(v.segment, ' ') THEN 'segment' END,
                          CASE WHEN trim(e.city, ' ') IS DISTINCT FROM trim(v.city, ' ') THEN 'city' END) AS differing
    FROM accounts e FULL JOIN open_versions v ON v.account_id = e.account_id
)
SELECT coalesce(extract_id, stored_id) AS account_id,
       CASE WHEN stored_id IS NULL THEN 'insert' WHEN extract_id IS NULL THEN 'delete'
            WHEN differing <> '' THEN 'update' ELSE 'unchanged' END AS merge_action,
       CASE WHEN merge_action = 'update' THEN differing END AS changed_columns, account_sk AS old_sk
FROM compared
