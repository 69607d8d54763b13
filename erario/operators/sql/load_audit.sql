SELECT year, count(*) AS row_count, count(DISTINCT entity) AS entity_count
FROM ledger GROUP BY year
UNION ALL
SELECT NULL, count(*), count(DISTINCT entity) FROM ledger
