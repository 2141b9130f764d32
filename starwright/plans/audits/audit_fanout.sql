WITH amounts AS (
    SELECT o_orderkey, TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(18, 2))::DECIMAL(38, 2) AS amount FROM orders
), matches AS (
    SELECT l_orderkey AS o_orderkey, count(*) AS n FROM lineitem GROUP BY l_orderkey
)
SELECT count(*) FILTER (n IS NULL) AS dropped_rows, sum(amount) AS base_total,
       sum(amount) FILTER (n IS NOT NULL) AS matched_total, sum(amount * n) AS joined_total
FROM amounts LEFT JOIN matches USING (o_orderkey)
