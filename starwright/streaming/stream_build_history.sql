WITH counted AS (
    SELECT DISTINCT ON (user_id, ts) user_id, ts, event_type
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    ORDER BY user_id, ts, event_id DESC, event_type DESC NULLS LAST
), numbered AS (
    SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS next_ts,
           row_number() OVER (PARTITION BY user_id ORDER BY ts)
           - row_number() OVER (PARTITION BY user_id, event_type ORDER BY ts) AS run
    FROM counted
)
SELECT user_id, min(ts) AS valid_from, last(next_ts ORDER BY ts) AS valid_to, event_type, count(*) AS event_count
FROM numbered
GROUP BY user_id, event_type, run
