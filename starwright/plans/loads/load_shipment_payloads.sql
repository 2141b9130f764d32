WITH messages AS (
    SELECT DISTINCT message_id, invoice_id, payload,
           CASE WHEN NOT json_valid(payload) THEN NULL WHEN json_type(payload) = 'OBJECT' THEN payload END AS body
    FROM shipment_events
), members AS (
    SELECT *, CASE WHEN json_type(body, 'weight_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN TRY_CAST(body ->> 'weight_kg' AS DECIMAL(30, 20)) END AS kilograms
    FROM messages
)
SELECT message_id, invoice_id,
       CASE WHEN coalesce(trim(payload, ' '), '') = '' THEN 'empty' WHEN body IS NULL THEN 'malformed'
            ELSE 'loaded' END AS outcome,
       CASE WHEN json_type(body, 'carrier') = 'VARCHAR' THEN body ->> 'carrier' END AS carrier,
       CASE WHEN regexp_full_match(body ->> 'parcels', '[0-9]{1,9}') THEN (body ->> 'parcels')::INT END AS parcels,
       CASE WHEN regexp_full_match(body ->> 'weight_g', '[0-9]{1,9}') THEN (body ->> 'weight_g')::BIGINT
            WHEN kilograms BETWEEN 0 AND 1000000 THEN round(kilograms * 1000)::BIGINT END AS weight_g
FROM members
