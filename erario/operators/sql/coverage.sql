SELECT year, count(DISTINCT entity) AS entity_count
FROM ledger GROUP BY year ORDER BY year
