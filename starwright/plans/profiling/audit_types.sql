WITH candidates(column_name, candidate) AS (
    VALUES ('payment_no', 'int'), ('payment_no', 'bigint'), ('invoice_no', 'bigint'), ('branch_no', 'int'),
           ('amount', 'decimal(18,2)'), ('paid_on', 'date')
), cells AS (
    SELECT row_id, column_name, raw, trim(raw, ' ') AS bare
    FROM payment_extract
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (payment_no, invoice_no, paid_on, amount, branch_no))
), converted AS (
    SELECT column_name, candidate, row_id, raw,
           CASE WHEN candidate = 'int' AND regexp_full_match(bare, '[+-]?[0-9]+')
                    THEN TRY_CAST(bare AS INT)::VARCHAR
                WHEN candidate = 'bigint' AND regexp_full_match(bare, '[+-]?[0-9]+')
                    THEN TRY_CAST(bare AS BIGINT)::VARCHAR
                WHEN candidate = 'decimal(18,2)' AND regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?')
                     AND abs(TRY_CAST(bare AS DECIMAL(38, 2))) < 10000000000000000
                    THEN TRY_CAST(bare AS DECIMAL(38, 2))::VARCHAR
                WHEN candidate = 'date' AND regexp_full_match(bare, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND bare >= '0001'
                    THEN TRY_CAST(bare AS DATE)::VARCHAR END AS standard
    FROM candidates LEFT JOIN cells USING (column_name)
)
SELECT column_name, candidate, count(row_id) - count(raw) AS null_count, max(strlen(raw))::INT AS max_bytes,
       count(raw) - count(standard) AS rejected, count(*) FILTER (raw <> standard) AS altered
FROM converted
GROUP BY column_name, candidate
