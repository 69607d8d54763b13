WITH codes AS (
  SELECT entity_code, min(entity) AS name FROM ledger WHERE entity_code IS NOT NULL GROUP BY entity_code
),
years AS (SELECT DISTINCT year FROM ledger),
filed AS (SELECT DISTINCT entity_code, year FROM ledger WHERE entity_code IS NOT NULL)
SELECT c.entity_code, y.year, c.name
FROM codes c CROSS JOIN years y
WHERE NOT EXISTS (SELECT 1 FROM filed f WHERE f.entity_code = c.entity_code AND f.year = y.year)
