WITH cov AS (SELECT year, count(DISTINCT entity) AS entity_count FROM ledger GROUP BY year)
SELECT year, entity_count, (SELECT max(entity_count) FROM cov) AS expected,
       entity_count = (SELECT max(entity_count) FROM cov) AS is_full,
       CAST(entity_count AS VARCHAR) AS label
FROM cov ORDER BY year
