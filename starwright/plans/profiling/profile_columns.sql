WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM accounts
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (name, email, phone, street, city, segment, rep_codes))
    GROUP BY ALL
), profiled(column_name) AS (
    VALUES ('name'), ('email'), ('phone'), ('street'), ('city'), ('segment'), ('rep_codes')
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (lower(trim(value, ' ')) IN ('', '-', 'n/a', 'null', 'unknown')), 0)::BIGINT
           AS placeholder_count,
       count(value) AS distinct_count, min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count
FROM profiled LEFT JOIN counts USING (column_name)
GROUP BY column_name
