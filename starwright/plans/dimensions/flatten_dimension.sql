SELECT c_custkey, c_name, c_mktsegment, c_nationkey, n_name, n_regionkey, r_name
FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
