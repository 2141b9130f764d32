WITH pairs(lhs_column, lhs_value, rhs_value, n) AS (
    SELECT 'subcategory', subcategory, category, count(*) FROM products GROUP BY ALL
    UNION ALL SELECT 'category', category, department, count(*) FROM products GROUP BY ALL
    UNION ALL SELECT 'sku', sku, name, count(*) FROM products GROUP BY ALL
)
SELECT lhs_column, lhs_value, count(*) AS rhs_values, sum(n)::BIGINT AS row_count,
       first(rhs_value ORDER BY n DESC, rhs_value NULLS LAST) AS majority_value,
       (sum(n) - max(n))::BIGINT AS minority_rows
FROM pairs
GROUP BY lhs_column, lhs_value
HAVING count(*) > 1
