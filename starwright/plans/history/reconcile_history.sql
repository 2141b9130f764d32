WITH moments(account_id, instant) AS (
    SELECT account_id, changed_at FROM account_log
    UNION SELECT account_id, valid_from FROM account_versions
    UNION SELECT account_id, valid_to FROM account_versions WHERE valid_to IS NOT NULL
), states AS (
    SELECT *,
           (SELECT CASE WHEN op <> 'D' THEN [segment] END FROM account_log l
            WHERE l.account_id = m.account_id AND changed_at <= instant
            ORDER BY changed_at DESC, change_id DESC LIMIT 1) AS truth,
           (SELECT [segment] FROM account_versions v
            WHERE v.account_id = m.account_id AND valid_from <= instant AND instant < coalesce(valid_to, 'infinity')
            ORDER BY valid_from DESC, account_sk DESC LIMIT 1) AS kept
    FROM moments m
), turning_points AS (
    FROM states
    QUALIFY [truth, kept] IS DISTINCT FROM lag([truth, kept]) OVER (PARTITION BY account_id ORDER BY instant)
)
SELECT account_id, instant AS period_from, lead(instant) OVER (PARTITION BY account_id ORDER BY instant) AS period_to,
       CASE WHEN kept IS NULL THEN 'missing' WHEN truth IS NULL THEN 'surplus' ELSE 'wrong' END AS problem,
       truth[1] AS true_segment, kept[1] AS stored_segment
FROM turning_points
QUALIFY truth IS DISTINCT FROM kept
