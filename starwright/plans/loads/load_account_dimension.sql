WITH changes AS (
    SELECT DISTINCT ON (account_id, changed_at) *, CASE WHEN op <> 'D' THEN [segment, city] END AS state
    FROM account_log
    ORDER BY account_id, changed_at, change_id DESC
), turning_points AS (
    FROM changes QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY changed_at)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) AS valid_to FROM turning_points
), names AS (
    SELECT account_id, last(name ORDER BY changed_at) AS name FROM changes WHERE op <> 'D' GROUP BY account_id
)
SELECT account_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current, segment, city,
       lag(segment) OVER (PARTITION BY account_id ORDER BY changed_at) AS previous_segment, names.name
FROM periods JOIN names USING (account_id)
WHERE op <> 'D'
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
