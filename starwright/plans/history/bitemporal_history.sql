WITH system_times AS (
    SELECT account_id, loaded_at AS known_from,
           lead(loaded_at) OVER (PARTITION BY account_id ORDER BY loaded_at) AS known_to
    FROM (SELECT DISTINCT account_id, loaded_at FROM account_log)
), in_force AS (
    SELECT DISTINCT ON (account_id, known_from, changed_at) *
    FROM system_times JOIN account_log USING (account_id)
    WHERE loaded_at <= known_from
    ORDER BY account_id, known_from, changed_at, change_id DESC
), snapshots AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY account_id, known_from ORDER BY changed_at) AS valid_to
    FROM in_force
)
SELECT change_id, account_id, segment, city, changed_at AS valid_from, valid_to,
       min(s.known_from) AS known_from, last(s.known_to ORDER BY s.known_from) AS known_to
FROM snapshots s
WHERE op <> 'D'
GROUP BY ALL
