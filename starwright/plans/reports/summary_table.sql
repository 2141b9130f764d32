SELECT (3 - bit_count(grouping(r_name, n_name, c_mktsegment)))::INT AS level_no, r_name, n_name, c_mktsegment,
       count(*) AS order_count, count(amount) AS amount_count, coalesce(sum(amount), 0) AS amount_sum
FROM (SELECT o_custkey, TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(18, 2)) AS amount FROM orders)
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY ROLLUP (r_name, n_name, c_mktsegment)
HAVING count(*) > 0
