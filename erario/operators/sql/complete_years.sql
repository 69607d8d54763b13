WITH cov AS (SELECT year, count(DISTINCT entity) AS entity_count FROM ledger GROUP BY year),
kept AS (
  SELECT * FROM cov
  WHERE entity_count >= (SELECT ceil(0.9 * max(entity_count)) FROM cov)
)
SELECT year, entity_count, year = (SELECT max(year) FROM kept) AS is_reference
FROM kept ORDER BY year
