WITH objects AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY month_start) AS month_total
    FROM (SELECT DISTINCT message_id, payload, date_trunc('month', loaded_at)::DATE AS month_start
          FROM shipment_events)
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), members AS (
    SELECT DISTINCT ON (message_id, member.key) month_start, month_total, member.key AS member_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(member.type)
                ELSE 'number' END AS json_type
    FROM objects, json_each(payload) member
)
SELECT month_start, member_name, json_type, count(*) AS message_count, count(*) / month_total AS share,
       month_start = min(month_start) OVER months AS is_first, month_start = max(month_start) OVER months AS is_last
FROM members
GROUP BY month_start, member_name, json_type, month_total
WINDOW months AS (PARTITION BY member_name, json_type)
