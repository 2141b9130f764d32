SELECT loaded_at::DATE AS load_date, count(*) AS row_count,
       count(*) - count(account_id) AS missing_account_id, count(*) - count(product_id) AS missing_product_id,
       count(*) - count(sold_at) AS missing_sold_at, count(*) - count(amount) AS missing_amount,
       greatest(missing_account_id, missing_product_id, missing_sold_at, missing_amount) * 10 > row_count AS is_alarming
FROM invoice_lines
GROUP BY load_date
