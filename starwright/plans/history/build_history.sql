WITH changes AS (
    SELECT DISTINCT ON (account_id, changed_at) *, CASE WHEN op <> 'D' THEN [segment, city] END AS state
    FROM account_log
    ORDER BY account_id, changed_at, change_id DESC
), turning_points AS (
    FROM changes QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY changed_at)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) AS valid_to FROM turning_points
)
SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY changed_at))::INT AS version_no,
       changed_at AS valid_from, valid_to, segment, city, change_id
FROM periods
WHERE op <> 'D'
