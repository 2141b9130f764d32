WITH occurrences AS (
    SELECT city, regexp_replace(trim(city, ' '), ' +', ' ', 'g') AS tidy, lower(tidy) AS family
    FROM (SELECT city FROM accounts
          UNION ALL SELECT city FROM account_versions
          UNION ALL SELECT city FROM (SELECT DISTINCT * FROM account_log))
    WHERE city IS NOT NULL
), families AS (
    SELECT family, first(tidy ORDER BY votes DESC, tidy) AS winner, count(DISTINCT city) AS spellings
    FROM (SELECT *, count(*) OVER (PARTITION BY tidy) AS votes FROM occurrences)
    GROUP BY family
)
SELECT city AS raw_city,
       CASE WHEN family NOT IN ('', '-', 'n/a', 'null', 'unknown') THEN winner END AS conformed_city,
       count(*) AS row_count, spellings
FROM occurrences JOIN families USING (family)
GROUP BY ALL
