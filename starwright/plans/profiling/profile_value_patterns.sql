SELECT column_name,
       regexp_replace(regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g')
           AS pattern,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       min(value) AS example
FROM payment_extract UNPIVOT (value FOR column_name IN (payment_no, invoice_no, paid_on, amount, branch_no))
GROUP BY 1, 2
