WITH winners AS (
    SELECT DISTINCT ON (product_id, attribute) product_id, lower(trim(attr_name, ' ')) AS attribute,
           lower(trim(attr_value, ' ')) AS value
    FROM product_attributes
    ORDER BY product_id, attribute, set_at DESC NULLS LAST, entry_id DESC
), typed AS (
    SELECT product_id, attribute,
           CASE WHEN value NOT IN ('', 'n/a') THEN value END AS as_label,
           CASE WHEN regexp_full_match(value, '[0-9]{1,9}') THEN value::INT END AS as_count,
           CASE WHEN value IN ('y', 'yes', '1', 'true') THEN true
                WHEN value IN ('n', 'no', '0', 'false') THEN false END AS as_flag
    FROM winners
)
SELECT product_id,
       max(as_label) FILTER (attribute = 'color') AS color,
       max(as_label) FILTER (attribute = 'material') AS material,
       max(as_count) FILTER (attribute = 'weight_g') AS weight_g,
       max(as_count) FILTER (attribute = 'pack_size') AS pack_size,
       max(as_flag) FILTER (attribute = 'hazardous') AS hazardous,
       count(*) FILTER (attribute NOT IN ('color', 'material', 'weight_g', 'pack_size', 'hazardous'))
           AS other_attributes
FROM products LEFT JOIN typed USING (product_id)
GROUP BY product_id
