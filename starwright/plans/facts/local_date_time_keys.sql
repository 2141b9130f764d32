WITH headers AS (
    SELECT DISTINCT ON (invoice_id) * FROM invoices ORDER BY invoice_id, revision DESC
), localised AS (
    SELECT invoice_id, issued_at, z.name IS NOT NULL AS zone_known,
           timezone(coalesce(z.name, 'UTC'), timezone('UTC', issued_at)) AS local_time
    FROM headers
    LEFT JOIN pg_timezone_names() z ON z.name = time_zone AND z.name LIKE '%/%' AND z.name NOT LIKE 'SystemV/%'
)
SELECT invoice_id, coalesce(strftime(issued_at, '%Y%m%d')::INT, -1) AS utc_date_key,
       coalesce(strftime(local_time, '%Y%m%d')::INT, -1) AS local_date_key,
       coalesce(strftime(local_time, '%H%M')::INT, -1) AS local_time_key, zone_known
FROM localised
