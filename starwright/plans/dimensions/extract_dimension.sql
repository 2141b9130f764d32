WITH headers AS (
    SELECT DISTINCT ON (invoice_id) depot_code, nullif(trim(depot_name, ' '), '') AS name,
           nullif(trim(depot_region, ' '), '') AS region, nullif(trim(time_zone, ' '), '') AS zone
    FROM invoices
    ORDER BY invoice_id, revision DESC
), votes AS (
    SELECT *, count(name) OVER (PARTITION BY depot_code, name) AS name_votes,
           count(region) OVER (PARTITION BY depot_code, region) AS region_votes,
           count(zone) OVER (PARTITION BY depot_code, zone) AS zone_votes
    FROM headers
), settled AS (
    SELECT depot_code, first(name ORDER BY name_votes DESC, name) AS depot_name,
           first(region ORDER BY region_votes DESC, region) AS depot_region,
           first(zone ORDER BY zone_votes DESC, zone) AS time_zone
    FROM votes
    GROUP BY depot_code
)
SELECT settled.*, count(*) AS invoice_count,
       count(*) FILTER (name <> depot_name OR region <> depot_region OR zone <> time_zone) AS conflicting_invoices
FROM settled JOIN headers USING (depot_code)
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT NULL, NULL, NULL, NULL, count(*), 0 FROM headers WHERE depot_code IS NULL
