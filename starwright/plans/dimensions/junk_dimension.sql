WITH flags AS (
    SELECT DISTINCT ON (invoice_id) nullif(lower(trim(COLUMNS(['status', 'channel', 'terms', 'rush']), ' ')), '')
    FROM invoices
    ORDER BY invoice_id, revision DESC
)
SELECT status, channel, terms,
       CASE WHEN rush IN ('y', 'yes', '1', 'true') THEN true WHEN rush IN ('n', 'no', '0', 'false') THEN false END
           AS is_rush,
       count(*) AS invoice_count
FROM flags
GROUP BY ALL
