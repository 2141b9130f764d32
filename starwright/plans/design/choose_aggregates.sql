WITH RECURSIVE lines AS (
    SELECT DISTINCT *, date_trunc('month', sold_at) AS month_start FROM invoice_lines
), cells AS (
    SELECT 15 - grouping(month_start, depot_code, product_id, account_id) AS cell_code
    FROM lines
    GROUP BY CUBE (account_id, product_id, depot_code, month_start)
), views AS MATERIALIZED (
    SELECT code::INT AS code, (SELECT count(*) FROM cells WHERE cell_code = code) AS size FROM range(16) codes(code)
), picks(chosen, view_rows, line_count, smallest, total_cost, benefit) AS (
    SELECT []::INT[], 0::BIGINT, count(*), repeat([NULL::BIGINT], 16), 16 * count(*), 0::BIGINT FROM lines
    UNION ALL
    (SELECT list_append(chosen, code), size, line_count, lowered,
            list_sum(list_transform(lowered, lambda cost: coalesce(cost, line_count))) AS new_cost,
            total_cost - new_cost
     FROM (SELECT *, list_transform(smallest, lambda cost, place:
                         if(code & (place - 1) = place - 1, least(cost, size), cost)) AS lowered
           FROM picks JOIN views ON NOT list_contains(chosen, code)
           WHERE len(chosen) < 5)
     ORDER BY new_cost, code
     LIMIT 1)
)
SELECT len(chosen)::INT AS pick_no, chosen[-1] AS view_code, view_rows, benefit, total_cost
FROM picks
WHERE len(chosen) > 0
