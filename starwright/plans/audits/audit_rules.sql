WITH headers AS (
    SELECT DISTINCT ON (invoice_id) * FROM invoices ORDER BY invoice_id, revision DESC
), verdicts AS (
    SELECT unnest(range(6)) AS rule_no,
           unnest([l.amount = l.quantity * l.unit_price::DECIMAL(28, 2) - l.discount,
                   l.quantity <> 0,
                   l.loaded_at >= l.sold_at,
                   l.account_id = h.account_id,
                   l.sold_at::DATE = h.issued_at::DATE,
                   h.due_date >= l.sold_at::DATE]) AS holds
    FROM (SELECT DISTINCT * FROM invoice_lines) l LEFT JOIN headers h USING (invoice_id)
), rules(rule_no, rule_name) AS (
    VALUES (0, 'amount_adds_up'), (1, 'quantity_nonzero'), (2, 'loaded_after_sale'),
           (3, 'account_matches_header'), (4, 'day_matches_header'), (5, 'due_after_sale')
)
SELECT rule_name, count(*) FILTER (holds) AS true_count, count(*) FILTER (NOT holds) AS false_count,
       count(verdicts.rule_no) - count(holds) AS null_count
FROM rules LEFT JOIN verdicts USING (rule_no)
GROUP BY rule_name
