WITH texts AS (
    SELECT row_number() OVER (ORDER BY is_item, id, text) AS row_no, is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), ahead AS (
    SELECT *,
           list(word) OVER (PARTITION BY row_no ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_ten
    FROM (SELECT row_no, is_item, id, unnest(words) AS word, unnest(range(len(words))) AS word_no FROM texts)
), windows AS (
    SELECT id::VARCHAR AS item, next_ten AS passage FROM ahead WHERE is_item AND (len(next_ten) = 10 OR word_no = 0)
), passages AS (
    SELECT row_no, word_no, next_ten[1:size] AS passage
    FROM ahead, (SELECT DISTINCT len(passage) AS size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_no, item, unnest(range(word_no, word_no + len(passage))) AS hit
          FROM passages JOIN windows USING (passage))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.row_no = texts.row_no
WHERE NOT is_item
