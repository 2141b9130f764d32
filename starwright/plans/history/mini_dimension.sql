WITH changes AS (
    SELECT account_id, changed_at, change_id,
           CASE WHEN op = 'D' THEN NULL WHEN credit_limit IS NULL THEN 'none' WHEN credit_limit < 5000 THEN 'low'
                WHEN credit_limit < 25000 THEN 'mid' ELSE 'high' END AS limit_band,
           CASE WHEN op = 'D' THEN NULL WHEN risk_score IS NULL THEN 'none' WHEN risk_score < 30 THEN 'low'
                WHEN risk_score < 60 THEN 'mid' ELSE 'high' END AS risk_band
    FROM account_log
), lines AS (
    SELECT DISTINCT ON (line_id) limit_band, risk_band, line_id, amount
    FROM invoice_lines l LEFT JOIN changes c ON c.account_id = l.account_id AND changed_at <= sold_at
    ORDER BY line_id, changed_at DESC, change_id DESC
)
SELECT limit_band, risk_band, count(line_id) AS line_count, coalesce(sum(amount), 0) AS amount
FROM (FROM lines
      UNION ALL SELECT limit_band, risk_band, NULL, NULL FROM changes
      UNION ALL SELECT NULL, NULL, NULL, NULL)
GROUP BY limit_band, risk_band
