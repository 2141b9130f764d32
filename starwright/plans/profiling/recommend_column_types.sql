WITH spelled AS (
    SELECT COLUMNS('l_(orderkey|partkey|suppkey|linenumber|quantity|extendedprice|discount|tax)')::VARCHAR
    FROM lineitem
), cells AS (
    SELECT column_name, spelling, TRY_CAST(spelling AS DECIMAL(38, 6)) AS exact,
           coalesce(exact::VARCHAR::DOUBLE = spelling::DOUBLE, false) AS fits,
           length(rtrim(split_part(exact::VARCHAR, '.', 2), '0')) AS decimals,
           length(ltrim(split_part(exact::VARCHAR, '.', 1), '-0')) AS digits
    FROM spelled UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       CASE WHEN count(spelling) = 0 THEN NULL
            WHEN count(spelling) FILTER (NOT fits) > 0 THEN 'double'
            WHEN max(decimals) = 0 AND min(exact) >= -128 AND max(exact) <= 127 THEN 'tinyint'
            WHEN max(decimals) = 0 AND min(exact) >= -32768 AND max(exact) <= 32767 THEN 'smallint'
            WHEN max(decimals) = 0 AND min(exact) >= -2147483648 AND max(exact) <= 2147483647 THEN 'int'
            WHEN max(decimals) = 0 AND min(exact) >= -9223372036854775808 AND max(exact) <= 9223372036854775807
                THEN 'bigint'
            WHEN max(digits) + max(decimals) <= 18
                THEN format('decimal({},{})', max(digits) + max(decimals), max(decimals))
            ELSE 'double' END AS best_type,
       count(cells.column_name) - count(spelling) AS null_count,
       count(*) FILTER (isfinite(spelling::DOUBLE) AND spelling::DOUBLE <> floor(spelling::DOUBLE)) AS fractional_count
FROM (SELECT column_name FROM (DESCRIBE SELECT * FROM spelled)) LEFT JOIN cells USING (column_name)
GROUP BY 1
