WITH trimmed AS (
    SELECT row_id, trim(COLUMNS(['payment_no', 'invoice_no', 'paid_on', 'amount']), ' ') FROM payment_extract
), typed AS (
    SELECT row_id,
           CASE WHEN regexp_full_match(payment_no, '[0-9]{1,18}') THEN payment_no::BIGINT END AS payment_id,
           CASE WHEN regexp_full_match(invoice_no, '[0-9]{1,18}') THEN invoice_no::BIGINT END AS invoice_id,
           CASE WHEN regexp_full_match(paid_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{8}')
                THEN try_strptime(paid_on, ['%Y-%m-%d', '%d/%m/%Y', '%Y%m%d'])::DATE END AS any_date,
           CASE WHEN year(any_date) >= 1900 THEN any_date END AS paid_date,
           CASE WHEN regexp_full_match(amount, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN amount::DECIMAL(18, 2) END AS amount
    FROM trimmed
), checked AS (
    SELECT *, CASE WHEN payment_id IS NULL THEN 'bad_payment_no' WHEN invoice_id IS NULL THEN 'bad_invoice_no'
                   WHEN paid_date IS NULL THEN 'bad_paid_on' WHEN amount IS NULL THEN 'bad_amount' END AS reason
    FROM typed
)
SELECT row_id,
       coalesce(reason, if(row_id < max(row_id) OVER (PARTITION BY payment_id, reason), 'superseded', 'loaded'))
           AS outcome,
       payment_id, invoice_id, paid_date, amount
FROM checked
