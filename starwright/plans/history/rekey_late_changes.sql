WITH changes AS (
    SELECT *, CASE WHEN op <> 'D' THEN {'id': change_id, 'segment': segment} END AS state FROM account_log
), chosen AS (
    SELECT line_id, l.account_id, amount,
           first(state ORDER BY changed_at DESC, change_id DESC) FILTER (c.loaded_at <= l.loaded_at) AS booked,
           first(state ORDER BY changed_at DESC, change_id DESC) AS correct
    FROM invoice_lines l JOIN changes c ON c.account_id = l.account_id AND changed_at <= sold_at
    GROUP BY line_id, l.account_id, amount
)
SELECT line_id, account_id, amount, coalesce(booked.id, -1) AS booked_change_id,
       coalesce(correct.id, -1) AS right_change_id, booked.segment AS booked_segment, correct.segment AS right_segment
FROM chosen
WHERE (booked IS NULL) <> (correct IS NULL) OR booked.segment IS DISTINCT FROM correct.segment
