WITH revisions AS (
    SELECT DISTINCT * FROM invoices
), combinations AS (
    SELECT grouping(total, revision, issued_at, invoice_id, depot_code, account_id) AS left_out
    FROM revisions
    GROUP BY CUBE (account_id, depot_code, invoice_id, issued_at, revision, total)
), column_sets AS (
    SELECT list_filter(['account_id', 'depot_code', 'invoice_id', 'issued_at', 'revision', 'total'],
                       lambda name, place: (mask >> (place - 1)) & 1 = 0) AS names,
           (SELECT count(*) FROM combinations WHERE left_out = mask) AS distinct_count
    FROM range(64) masks(mask)
), measured AS (
    SELECT *, (SELECT count(*) FROM revisions) - distinct_count AS surplus_rows
    FROM column_sets
    WHERE len(names) BETWEEN 1 AND 3
)
SELECT array_to_string(names, ',') AS column_set, len(names)::INT AS set_size, distinct_count, surplus_rows,
       surplus_rows = 0 AS is_key,
       surplus_rows = 0 AND NOT EXISTS (
           SELECT 1 FROM measured smaller
           WHERE smaller.surplus_rows = 0 AND smaller.names <> m.names AND list_has_all(m.names, smaller.names)
       ) AS is_minimal
FROM measured m
