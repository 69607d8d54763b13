cov AS (SELECT year, count(DISTINCT entity) AS entity_count FROM ledger GROUP BY year),
ref AS (
  SELECT max(year) AS year FROM cov
  WHERE entity_count >= (SELECT ceil(0.9 * max(entity_count)) FROM cov)
)
